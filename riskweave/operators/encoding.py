"""One-hot encoding: one vector slot per training category, followed by one per unscaled numeric feature.

No reference category is dropped, null is a category if it occurred in training, and unseen values encode as all zeros.
``StringIndexer`` is unsuitable because it treats null as unseen and aggregates every vocabulary in a single task.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from typing import Self

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.config import Roles
from riskweave.functions.literals import collection_literal
from riskweave.functions.names import quoted
from riskweave.operators.categories import (
    CELL,
    Category,
    category_counts,
    map_categories,
)
from riskweave.operators.joins import adaptive_broadcast_join
from riskweave.operators.ordered import with_position
from riskweave.scratch import materialize

# Maximum number of categories held on the driver; a larger vocabulary remains a DataFrame.
MAX_COLLECTED_CATEGORIES = 250_000
FEATURE_VECTOR = "features"


def vocabulary(rows: DataFrame, categoricals: Sequence[str]) -> DataFrame:
    """Return each category with its ``row_count``, its ``category_index`` within the feature, and its ``slot``.

    Categories are indexed in code point order with nulls last. Features are laid out in the given order.
    """
    counts = materialize(
        category_counts(rows, categoricals).withColumn(
            "_is_null", F.col("category").isNull()
        )
    )
    sizes = dict(counts.groupBy("feature").count().collect())
    offsets = accumulate((sizes.get(name, 0) for name in categoricals), initial=0)
    first_slot = collection_literal(
        dict(zip(categoricals, offsets, strict=False)), "map<string, long>"
    )[F.col("feature")]
    return with_position(
        counts, ["_is_null", "category"], "category_index", within=["feature"]
    ).select(
        *CELL,
        F.col("category_index").cast("int"),
        (first_slot + F.col("category_index")).cast("int").alias("slot"),
        "row_count",
    )


def encoded_name(
    feature: Column, category: Column, categoricals: Sequence[str]
) -> Column:
    """Build an encoded column name: ``cat__<feature>_<category>`` with null as ``nan``, or ``remainder__<feature>``."""
    indicator_name = F.concat(
        F.lit("cat__"), feature, F.lit("_"), F.coalesce(category, F.lit("nan"))
    )
    return F.when(feature.isin(*categoricals), indicator_name).otherwise(
        F.concat(F.lit("remainder__"), feature)
    )


def slot_column(feature: str) -> str:
    """Return the name of the slot column that ``Encoder.with_slots`` adds for a categorical feature."""
    return f"_slot_{feature}"


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder. ``slots`` maps each feature's categories to slots, as a DataFrame if too large to collect."""

    roles: Roles
    indicator_count: int
    slots: Mapping[str, Mapping[Category, int]] | DataFrame

    @classmethod
    def fit(cls, rows: DataFrame, roles: Roles) -> Self:
        """Fit an encoder on the categories in ``rows``."""
        pairs = (
            category_counts(rows, roles.categoricals)
            .select(*CELL)
            .take(MAX_COLLECTED_CATEGORIES + 1)
        )
        if len(pairs) <= MAX_COLLECTED_CATEGORIES:
            return cls.of(pairs, roles)
        vocabulary_df = materialize(vocabulary(rows, roles.categoricals))
        return cls(roles, vocabulary_df.count(), vocabulary_df)

    @classmethod
    def of(cls, pairs: Iterable[tuple[str, Category]], roles: Roles) -> Self:
        """Build an encoder from known (feature, category) pairs, using the same slot order as ``vocabulary``."""
        categories = {name: set() for name in roles.categoricals}
        for feature, category in pairs:
            categories[feature].add(category)
        slot_counter = count()
        slots = {
            name: {
                category: next(slot_counter)
                for category in sorted(values, key=lambda x: (x is None, x or ""))
            }
            for name, values in categories.items()
        }
        return cls(roles, next(slot_counter), slots)

    @property
    def width(self) -> int:
        """The number of slots in the feature vector."""
        return self.indicator_count + len(self.roles.numerics)

    def with_slots(self, rows: DataFrame) -> DataFrame:
        """Add a slot column per categorical feature, named by ``slot_column``. Unseen values get a null slot."""
        if not isinstance(self.slots, DataFrame):
            mappings = {name: self.slots[name] for name in self.roles.categoricals}
            mapped, slots = map_categories(rows, mappings, "int")
            return mapped.selectExpr(
                "*", *(f"{slot} AS {slot_column(name)}" for name, slot in slots.items())
            )
        encoded = rows
        for name in self.roles.categoricals:
            # Wrap the join key in a struct so that null categories can match.
            join_key = F.struct(F.col(name).cast("string").alias("category")).alias(
                "_category"
            )
            lookup = self.slots.filter(F.col("feature") == name)
            lookup = lookup.select(
                F.struct("category").alias("_category"),
                F.col("slot").alias(slot_column(name)),
            )
            encoded = adaptive_broadcast_join(
                encoded.select("*", join_key), lookup, "_category"
            ).drop("_category")
        return encoded

    def sparse_rows(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Encode each row in sparse form: ascending non-zero ``slots``, ``slot_values`` and the vector ``width``."""
        slot_cols = [slot_column(name) for name in self.roles.categoricals]
        numerics = dict(
            enumerate(map(quoted, self.roles.numerics), start=self.indicator_count)
        )
        slot_exprs = [f"coalesce({slot}, -1)" for slot in slot_cols]
        slot_exprs += [f"if({name} = 0, -1, {slot})" for slot, name in numerics.items()]
        value_exprs = [f"double({slot} IS NOT NULL)" for slot in slot_cols]
        value_exprs += [f"double({name})" for name in numerics.values()]
        return self.with_slots(rows).selectExpr(
            *map(quoted, keep),
            f"{self.width} AS width",
            f"array_remove(array({', '.join(slot_exprs)}), -1) AS slots",
            f"array_remove(array({', '.join(value_exprs)}), 0D) AS slot_values",
        )

    def named_cells(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Unpivot to one ``column_name`` and ``cell_value`` per input row and feature, omitting unseen values."""
        stack_args = [
            f"'{name}', string(`{name}`), if({slot_column(name)} IS NULL, NULL, 1D)"
            for name in self.roles.categoricals
        ]
        stack_args += [
            f"'{name}', string(NULL), double(`{name}`)" for name in self.roles.numerics
        ]
        name = encoded_name(
            F.col("feature"), F.col("category"), self.roles.categoricals
        )
        return (
            self.with_slots(rows)
            .select(
                *keep,
                F.expr(
                    f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, category, cell_value)"
                ),
            )
            .filter(F.col("cell_value").isNotNull())
            .select(*keep, "feature", name.alias("column_name"), "cell_value")
        )

    def vectors(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Encode each row as an MLlib vector in the ``features`` column."""
        sizes = self._block_sizes()
        names = [name for name in self.roles.categoricals if sizes.get(name)]
        offsets = accumulate((sizes[name] for name in names), initial=0)
        # Unseen values map to an extra last index, which OneHotEncoder drops. Setting the sizes in the column metadata
        # lets it fit without scanning the data.
        indexes = [
            F.coalesce(F.col(slot_column(name)) - offset, F.lit(sizes[name])).alias(
                f"_index_{name}",
                metadata={"ml_attr": {"type": "nominal", "num_vals": sizes[name] + 1}},
            )
            for name, offset in zip(names, offsets, strict=False)
        ]
        passthrough_cols = dict.fromkeys([*keep, *self.roles.numerics])
        encoded = self.with_slots(rows).select(*passthrough_cols, *indexes)
        one_hot_cols = [f"_block_{name}" for name in names]
        if names:
            one_hot = OneHotEncoder(
                inputCols=[f"_index_{name}" for name in names],
                outputCols=one_hot_cols,
                dropLast=True,
            )
            encoded = one_hot.fit(encoded).transform(encoded)
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *self.roles.numerics], outputCol=FEATURE_VECTOR
        )
        return assembler.transform(encoded).select(*keep, FEATURE_VECTOR)

    def _block_sizes(self) -> dict[str, int]:
        if isinstance(self.slots, DataFrame):
            return dict(self.slots.groupBy("feature").count().collect())
        return {name: len(slots) for name, slots in self.slots.items()}
