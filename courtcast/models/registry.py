"""Save fitted models and load them for scoring.

Each save creates a new version directory and writes its `_SUCCESS` marker last, so scoring never reads a
partially written model and earlier versions remain available.
"""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession

from courtcast.models.ensemble import (
    MODELS,
    Ensemble,
    EnsembleSettings,
    Model,
    Settings,
)
from courtcast.models.logistic import LogisticModel
from courtcast.models.trees import TreeModel
from courtcast.operators.features import FeatureRules
from courtcast.schemas import DIFFERENCES
from courtcast.sources import files
from courtcast.trees import nodes


@dataclass(frozen=True)
class SavedModels:
    """A loaded version: its models by name and the feature rules required to build their predictors."""

    models: dict[str, Model]
    rules: FeatureRules

    @property
    def ensemble(self) -> Ensemble:
        """The ensemble of all three models."""
        if set(self.models) != set(MODELS):
            raise ValueError(
                f"blending needs the models {MODELS}, but this version holds {list(self.models)}"
            )
        return Ensemble(**self.models)


def save_models(
    spark: SparkSession,
    model_dir: str,
    models: Mapping[str, Model],
    settings: Mapping[str, Settings],
    rules: FeatureRules,
) -> str:
    """Save the models as a new version under `model_dir` and return its path. All must use the same predictors."""
    (predictors,) = {model.predictors for model in models.values()}
    version_path = files.new_version_path(model_dir)

    def save_model(name: str, model: Model) -> dict:
        if isinstance(model, LogisticModel):
            return {"weights": model.weights, "scales": model.scales}
        files.write_text(
            spark,
            f"{version_path}/{name}.json",
            json.dumps([nodes.as_lists(tree) for tree in model.trees]),
        )
        return {"trees": len(model.trees), "boosted": model.boosted}

    manifest = {
        "predictors": predictors,
        "feature_rules": asdict(rules),
        "settings": {name: asdict(settings[name]) for name in models},
        "models": {name: save_model(name, model) for name, model in models.items()},
    }
    files.write_text(
        spark, f"{version_path}/manifest.json", json.dumps(manifest, indent=2)
    )
    files.write_text(spark, f"{version_path}/_SUCCESS")
    return version_path


def find_latest_version(spark: SparkSession, model_dir: str) -> str:
    """Return the path of the latest complete version under `model_dir`."""
    markers = files.glob(spark, f"{model_dir}/v*/_SUCCESS")
    if not markers:
        raise FileNotFoundError(f"{model_dir} holds no saved models; train some first")
    return markers[-1].removesuffix("/_SUCCESS")


def load_settings(spark: SparkSession, path: str) -> EnsembleSettings:
    """Load settings from a version, or from the latest one in a model directory. Missing models use defaults."""
    version_path = (
        path
        if files.exists(spark, f"{path}/manifest.json")
        else find_latest_version(spark, path)
    )
    return EnsembleSettings().changed(
        json.loads(files.read_text(spark, f"{version_path}/manifest.json"))["settings"]
    )


def load_models(spark: SparkSession, version_path: str) -> SavedModels:
    """Load the version at a path returned by `save_models` or `find_latest_version`."""
    manifest = json.loads(files.read_text(spark, f"{version_path}/manifest.json"))
    predictors = tuple(manifest["predictors"])
    if unknown := set(predictors) - DIFFERENCES.keys():
        raise ValueError(
            f"{version_path} was trained on unknown predictors: {sorted(unknown)}"
        )

    def load_model(name: str, entry: dict) -> Model:
        if "weights" in entry:
            return LogisticModel(
                tuple(entry["weights"]), tuple(entry["scales"]), predictors
            )
        if "trees" not in entry:
            raise ValueError(
                f"{version_path} holds trees in the format of release 0.2; train them anew"
            )
        trees = [
            nodes.from_lists(tree)
            for tree in json.loads(
                files.read_text(spark, f"{version_path}/{name}.json")
            )
        ]
        return TreeModel(trees, entry["boosted"], predictors)

    models = {
        name: load_model(name, entry) for name, entry in manifest["models"].items()
    }
    return SavedModels(models, FeatureRules(**manifest["feature_rules"]))
