"""Check that duplicate detection is exact without a full comparison of every input row."""

import re

from courtcast.frames import create_local_df
from courtcast.operators import quality
from tests.support import assert_same_rows


def test_only_rows_with_duplicate_hashes_are_grouped(spark, capsys):
    # Spark's hash skips nulls, so the first two rows are distinct but their hashes collide.
    rows = [
        (1, None),
        (None, 1),
        (None, None),
        (None, None),
        *[(2, 3)] * 3,
        *[(n, n) for n in range(50)],
    ]
    df = create_local_df(spark, rows, "first int, second int")
    counts_df = quality._with_duplicate_counts(df)
    counts_df.explain()
    assert re.search(
        r"partial_count.*\n(?:.*Project.*\n)*.*BroadcastHashJoin.*LeftSemi",
        capsys.readouterr().out,
    )
    assert_same_rows(counts_df, df.groupBy(*df.columns).count())
