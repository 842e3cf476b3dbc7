"""Validated job settings: column roles, table names and parameters."""

import json
import math
import re
import tomllib
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import (
    MISSING,
    astuple,
    dataclass,
    field,
    fields,
    is_dataclass,
    replace,
)
from importlib import resources
from pathlib import Path
from types import UnionType
from typing import Any, Self, get_args, get_origin

from riskweave.columns import RESERVED
from riskweave.errors import ConfigError

BALANCED = "balanced"


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ConfigError(message)


def _require_safe_identifiers(names: Iterable[str], setting_name: str) -> None:
    invalid_names = [name for name in names if not re.fullmatch(r"[A-Za-z0-9_]+", name)]
    _require(
        not invalid_names,
        f"{setting_name} may hold only ASCII letters, digits and underscores: {invalid_names}",
    )


def _require_class_weights(weights: str | tuple[float, ...], setting_name: str) -> None:
    is_valid_pair = (
        not isinstance(weights, str)
        and len(weights) == 2
        and all(0 < w < math.inf for w in weights)
    )
    _require(
        is_valid_pair or weights == BALANCED,
        f"{setting_name} must be {BALANCED!r} or two positive numbers",
    )


@dataclass(frozen=True)
class Roles:
    """Categorical, numeric and target column names, plus the positive and negative label values."""

    categoricals: tuple[str, ...]
    numerics: tuple[str, ...]
    target: str
    positive: str = "Yes"
    negative: str = "No"

    def __post_init__(self) -> None:
        _require(bool(self.features), "roles need at least one feature")
        _require_safe_identifiers(self.columns, "column names")
        counts = Counter(name.lower() for name in self.columns)
        duplicates = sorted(name for name, count in counts.items() if count > 1)
        _require(not duplicates, f"columns with more than one role: {duplicates}")
        _require(
            RESERVED.isdisjoint(counts),
            f"reserved column names: {sorted(RESERVED.intersection(counts))}",
        )
        _require(
            self.positive != self.negative,
            "the positive and the negative label must differ",
        )

    @property
    def features(self) -> tuple[str, ...]:
        """Categorical feature names followed by numeric feature names."""
        return (*self.categoricals, *self.numerics)

    @property
    def columns(self) -> tuple[str, ...]:
        """Feature column names followed by the target column name."""
        return (*self.features, self.target)

    def without(self, *names: str) -> Self:
        """Return a copy with the given features removed."""
        return replace(
            self,
            categoricals=tuple(name for name in self.categoricals if name not in names),
            numerics=tuple(name for name in self.numerics if name not in names),
        )

    def with_numerics(self, *names: str) -> Self:
        """Return a copy with the given numeric features appended."""
        return replace(self, numerics=(*self.numerics, *names))


@dataclass(frozen=True)
class FitSettings:
    """Solver settings for minimising ``c * sum(log loss) + 0.5 * sum(weights ** 2)``, with an unpenalised intercept.

    A fit converges when the relative improvement estimated from the gradient is below ``tol``. Each row's loss is
    scaled by the ``class_weights`` entry for its label (0 or 1); "balanced" gives both classes equal total weight.
    """

    c: float = 1.0
    max_iter: int = 10_000
    tol: float = 1e-9
    fit_intercept: bool = True
    class_weights: str | tuple[float, ...] = (1.0, 1.0)

    def __post_init__(self) -> None:
        _require(0 < self.c < math.inf, "fit.c must be positive and finite")
        _require(self.max_iter > 0, "fit.max_iter must be positive")
        _require(0 < self.tol < 1, "fit.tol must lie between 0 and 1")
        _require_class_weights(self.class_weights, "fit.class_weights")

    def for_classes(self, num_negatives: int, num_positives: int) -> Self:
        """Return settings with "balanced" resolved to numeric class weights. Both class counts must be nonzero."""
        if self.class_weights != BALANCED:
            return self
        half_total = (num_negatives + num_positives) / 2
        return replace(
            self, class_weights=(half_total / num_negatives, half_total / num_positives)
        )


@dataclass(frozen=True)
class SplitSettings:
    """Holdout fractions for ingestion and exploration, and the seed for all random sampling."""

    test_share: float
    exploration_share: float
    seed: int

    def __post_init__(self) -> None:
        _require(0 < self.test_share < 1, "split.test_share must lie between 0 and 1")
        _require(
            0 < self.exploration_share < 1,
            "split.exploration_share must lie between 0 and 1",
        )


@dataclass(frozen=True)
class TuningSettings:
    """Candidate ``c`` values and fold count for cross-validation, and class weights for the weighted model."""

    penalties: tuple[float, ...]
    folds: int
    class_weights: str | tuple[float, ...]

    def __post_init__(self) -> None:
        _require(
            bool(self.penalties) and min(self.penalties) > 0,
            "tuning.penalties must list positive numbers",
        )
        _require(self.folds >= 2, "tuning.folds must be at least 2")
        _require_class_weights(self.class_weights, "tuning.class_weights")


@dataclass(frozen=True)
class FeatureGroups:
    """Categorical features that need special handling. See ``screening.toml`` for a description of each group."""

    stored: tuple[str, ...]
    backfilled: tuple[str, ...]
    graded: tuple[str, ...]
    region: str


@dataclass(frozen=True)
class ScoreSettings:
    """On-demand feature settings: SQL function ``function`` derives numeric feature ``name`` from column ``source``."""

    name: str
    function: str
    source: str
    grades: Mapping[str, int]
    default: int

    def __post_init__(self) -> None:
        _require_safe_identifiers(
            [self.name, self.source, self.function], "score names"
        )
        _require(bool(self.grades), "score.grades must not be empty")


@dataclass(frozen=True)
class ModelNames:
    """Registered model names for the four classifiers, and the alias used for serving."""

    basic: str
    probability: str
    lookup: str
    weighted: str
    alias: str

    def __post_init__(self) -> None:
        _require(
            len({self.basic, self.probability, self.lookup, self.weighted}) == 4,
            "model names must differ",
        )


@dataclass(frozen=True)
class TableNames:
    """Names of the tables that jobs read and write."""

    lines: str
    records: str
    train: str
    test: str
    features: str
    updates: str
    requests: str
    weights: str
    runs: str

    def __post_init__(self) -> None:
        names = astuple(self)
        _require_safe_identifiers(names, "table names")
        _require(len(set(names)) == len(names), "table names must differ")


@dataclass(frozen=True)
class Config:
    """Top-level job configuration.

    ``output_dir`` stores tables, models and streaming checkpoints; rerunning with the same directory resumes the job.
    If unset, each run uses a new directory under ``spark.checkpoint.dir``. ``csv_dir`` makes the delivery jobs read
    CSV files instead of the lines table. ``catalog_schema`` is the schema for loaded and published tables and the
    score function; if unset, jobs that need a schema create their own. ``tags`` are logged with every training run.
    """

    roles: Roles
    features: FeatureGroups
    score: ScoreSettings
    split: SplitSettings
    fit: FitSettings
    tuning: TuningSettings
    models: ModelNames
    tables: TableNames
    tags: Mapping[str, str] = field(default_factory=dict)
    output_dir: str | None = None
    csv_dir: str | None = None
    catalog_schema: str | None = None

    def __post_init__(self) -> None:
        groups = self.features
        referenced_cols = {
            *groups.stored,
            *groups.backfilled,
            *groups.graded,
            groups.region,
            self.score.source,
        }
        unknown_cols = sorted(referenced_cols.difference(self.roles.categoricals))
        _require(
            not unknown_cols,
            f"features and score.source must be among roles.categoricals: {unknown_cols}",
        )
        _require_safe_identifiers(
            self.catalog_schema.split(".") if self.catalog_schema else [],
            "catalog_schema",
        )
        _require(
            self.score.name not in self.roles.columns,
            f"score.name is already a column: {self.score.name}",
        )

    @property
    def supplied_roles(self) -> Roles:
        """Column roles limited to the features a scoring request supplies, excluding stored features."""
        return self.roles.without(*self.features.stored)


def _convert(value: Any, target_type: Any, key_path: str) -> Any:
    """Validate a parsed value against a type annotation and convert it to that type."""
    origin = get_origin(target_type)
    if is_dataclass(target_type):
        return _convert_section(value, target_type, key_path)
    if origin is UnionType:
        first_type, second_type = get_args(target_type)
        is_second_type = (
            isinstance(value, list | tuple)
            if get_origin(second_type) is tuple
            else value is None
        )
        return _convert(value, second_type if is_second_type else first_type, key_path)
    if origin is tuple:
        _require(isinstance(value, list | tuple), f"{key_path} must be a list")
        return tuple(
            _convert(item, get_args(target_type)[0], key_path) for item in value
        )
    if origin is Mapping:
        _require(isinstance(value, Mapping), f"{key_path} must be a mapping")
        key_type, item_type = get_args(target_type)
        return {
            _convert(key, key_type, key_path): _convert(item, item_type, key_path)
            for key, item in value.items()
        }
    if target_type is float and type(value) is int:
        return float(value)
    _require(
        type(value) is target_type,
        f"{key_path} must be of type {target_type.__name__}, not {value!r}",
    )
    return value


def _convert_section(value: Any, section_cls: type, key_path: str) -> Any:
    _require(isinstance(value, Mapping), f"{key_path} must be a mapping")
    schema = {f.name: f for f in fields(section_cls)}
    required = {
        name
        for name, f in schema.items()
        if f.default is MISSING and f.default_factory is MISSING
    }
    _require(
        value.keys() <= schema.keys(),
        f"unknown settings in {key_path}: {sorted(value.keys() - schema.keys())}",
    )
    _require(
        required <= value.keys(),
        f"missing settings in {key_path}: {sorted(required - value.keys())}",
    )
    return section_cls(
        **{
            key: _convert(item, schema[key].type, f"{key_path}.{key}")
            for key, item in value.items()
        }
    )


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ConfigError(
            "reading YAML needs the pyyaml package; TOML and JSON need nothing"
        ) from error
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(str(error)) from error


def _parse_file(path: Path) -> Mapping[str, Any]:
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    _require(path.suffix in parsers, f"{path} must end in one of {sorted(parsers)}")
    try:
        settings = parsers[path.suffix](path.read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ConfigError(f"cannot read {path}: {error}") from error
    _require(isinstance(settings, Mapping), f"{path} must hold a mapping")
    return settings


def load_config(path: str | Path | None = None, **overrides: Any) -> Config:
    """Load the default settings, applying overrides from a TOML, JSON or YAML file and then from keyword arguments.

    Sections are merged key by key, so ``load_config(fit={"c": 0.1})`` overrides only the regularisation parameter.
    """
    settings = tomllib.loads(
        resources.files(__package__)
        .joinpath("screening.toml")
        .read_text(encoding="utf-8")
    )
    for layer in (_parse_file(Path(path)) if path else {}, overrides):
        for name, value in layer.items():
            current = settings.get(name)
            mergeable = isinstance(current, Mapping) and isinstance(value, Mapping)
            settings[name] = {**current, **value} if mergeable else value
    return _convert(settings, Config, "config")


SCREENING = load_config()
