"""Detect credentials and distinguish widely copied examples from secrets that belong to one owner.

Regex rules extract candidates, then distinct repositories and owners are counted per candidate hash across the
corpus. A value shared by many owners is treated as a documentation example, while a random-looking value with a
single owner is probably live. Everything runs in Spark SQL, and no value is stored or shuffled in plaintext.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    expr,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_like,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from courtcast.llm.corpus import TEXT
from courtcast.operators.skew import skew_join
from courtcast.sources.scratch import materialize


@dataclass(frozen=True)
class DetectionRule:
    """Regex rule whose capture `group` is a candidate at `min_length` characters or more. The group must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    DetectionRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    DetectionRule("access", "AKIA[A-Z0-9]{14,}"),
    DetectionRule("hex", "[0-9a-f]{16,}"),
)
# Matches any long token containing a digit. Reported only if a base rule found the same value to be live.
REUSE_RULE = DetectionRule(
    "reuse", r"(?<![\w+/-])(?=[\w+/-]{12})[A-Za-z_+/-]*+[0-9][\w+/-]*+={0,2}"
)

# Substrings that mark a value as a placeholder.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx|00000000|12345678"
)
_MIN_DISTINCT_CHARACTERS = 8
_FINDING_FIELDS = "start, rule, end, kind, secret_sha256, owners, repositories, verdict"


def scan_secrets(
    docs: DataFrame,
    owner: Column,
    repository: Column,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return `doc_id` and `findings` for every row, with findings sorted by start offset and then by rule.

    Each finding has a `kind`, `start` and exclusive `end` in code points, `secret_sha256`, the number of
    `owners` and `repositories` the value appears in, and a `verdict`:

    - 'example': has at least `example_owners` owners, or multiple owners and at least `example_repositories` repositories;
    - 'weak': not widely copied, but is a placeholder, has no letters or has too few distinct characters;
    - 'live': random-looking with a single owner, regardless of repository count;
    - 'shared': random-looking with a few owners.

    Null and empty texts have no findings. Null counts as one owner, and as one repository per owner. Duplicate
    rows and rows with a null id are each reported without inflating owner counts. Long texts are not truncated.
    Empty input returns an empty result.
    """
    rules = (*BASE_RULES, REUSE_RULE)
    rows = docs.select(
        "doc_id",
        expr(f"{TEXT} AS text"),
        owner.alias("owner"),
        repository.alias("repository"),
    )
    matches = concat(
        *[_extract_matches(rule, rule_index) for rule_index, rule in enumerate(rules)]
    )
    scanned = materialize(
        rows.withColumns(
            {"row": monotonically_increasing_id(), "matches": matches}
        ).drop("text")
    )

    candidates = scanned.select("row", "owner", "repository", inline("matches"))
    ownership = materialize(
        _aggregate_ownership(
            candidates.filter("is_candidate"), example_owners, example_repositories
        )
    )

    end_offset = F.sum("advance").over(Window.partitionBy("row", "rule").orderBy("nth"))
    spans = candidates.withColumn("end", end_offset).filter("is_candidate")
    spans = spans.selectExpr(
        "row", "rule", "kind", "end - length AS start", "end", "secret_sha256"
    )
    classified = skew_join(spans, ownership, ["secret_sha256"], like=candidates)
    findings = (
        classified.filter(f"kind <> '{REUSE_RULE.kind}' OR verdict = 'live'")
        .groupBy("row")
        .agg(expr(f"sort_array(collect_list(struct({_FINDING_FIELDS}))) AS findings"))
        .selectExpr("row", f"{_without_covered_reuse('findings')} AS findings")
    )
    return scanned.join(findings, "row", "left").selectExpr(
        "doc_id", "coalesce(findings, array()) AS findings"
    )


def _extract_matches(rule: DetectionRule, rule_index: int) -> Column:
    """Extract all matches of a rule. `advance` is each match's end offset relative to the previous match's end."""
    pattern = lit(rule.pattern)

    def build_match_struct(match: Column, match_index: Column) -> Column:
        value = regexp_extract_all(match.whole, pattern, rule.group)[0]
        has_diverse_chars = (
            size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
        )
        return struct(
            lit(rule_index).alias("rule"),
            lit(rule.kind).alias("kind"),
            match_index.alias("nth"),
            (length(match.gap) + length(match.whole)).alias("advance"),
            length(value).alias("length"),
            (length(value) >= rule.min_length).alias("is_candidate"),
            sha2(value, 256).alias("secret_sha256"),
            (
                has_diverse_chars
                & value.rlike("[A-Za-z]")
                & ~value.rlike(_PLACEHOLDER_PATTERN)
            ).alias("looks_live"),
        )

    full_matches = regexp_extract_all("text", pattern, 0)
    gaps = split("text", pattern)
    zipped = F.filter(
        arrays_zip(full_matches.alias("whole"), gaps.alias("gap")),
        lambda match: match.whole.isNotNull(),
    )
    return when(
        regexp_like("text", pattern), transform(zipped, build_match_struct)
    ).otherwise(array())


def _aggregate_ownership(
    candidates: DataFrame, example_owners: int, example_repositories: int
) -> DataFrame:
    """Count owners and repositories per base-rule value and classify it. Each aggregation uses a map-side combine."""
    group_keys = ["secret_sha256", "looks_live"]
    is_base = bool_or("is_base").alias("is_base")
    counts = (
        candidates.withColumn("is_base", col("kind") != REUSE_RULE.kind)
        .groupBy(*group_keys, "owner")
        .agg(count_distinct(struct("repository")).alias("repositories"), is_base)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("owners"),
            F.sum("repositories").alias("repositories"),
            is_base,
        )
    )
    verdict = f"""CASE WHEN owners >= {int(example_owners)} THEN 'example'
                       WHEN owners > 1 AND repositories >= {int(example_repositories)} THEN 'example'
                       WHEN NOT looks_live THEN 'weak'
                       WHEN owners = 1 THEN 'live'
                       ELSE 'shared' END"""
    return counts.filter("is_base").selectExpr(
        "secret_sha256", "owners", "repositories", f"{verdict} AS verdict"
    )


def _without_covered_reuse(findings: str) -> str:
    """Build SQL that drops reuse findings with the same start as a base finding. Base findings must sort first."""
    return f"filter({findings}, (f, i) -> f.kind <> '{REUSE_RULE.kind}' OR NOT get({findings}, i - 1).start <=> f.start)"
