"""Exposure preparation: coverage rows, target-column rules, shards and loads.

The location file is wide (three values per peril); the load targets are
long (one coverage row per value) with defaults for every column the source
does not supply. Rule resolution runs once on the small target catalog and
becomes a single ``select`` of column references and literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilscope.operators.ordering import number_rows
from perilscope.schemas import COVERAGE_COLUMNS
from perilscope.sources.common import MALFORMED
from perilscope.sources.sinks import RejectedRowsError, TargetCountError, load_shards_parquet, shard_count

# Loss type of each coverage value position, and the label of each loss type.
LOSSTYPE_LABELS = {1: 7, 2: 8, 3: 9}


def coverage_rows(locations: DataFrame, peril: int = 1, id_name: str = "LOCCVGID") -> DataFrame:
    """Three rows per location row (repeats included): the peril's values as ``losstype``/``Value``.

    All other columns are carried unchanged. ``id_name`` numbers the output
    1..3n without gaps in LOCNUM order, ties by losstype.
    """
    if peril not in COVERAGE_COLUMNS:
        raise ValueError(f"unknown peril {peril}; expected one of {sorted(COVERAGE_COLUMNS)}")
    value_cols = COVERAGE_COLUMNS[peril]
    carried = [c for c in locations.columns if c not in value_cols]
    entries = F.array(*[F.struct(F.lit(i + 1).alias("losstype"), F.col(c).cast("double").alias("Value")) for i, c in enumerate(value_cols)])
    long = locations.select(*carried, F.explode(entries).alias("_e"))
    long = number_rows(long, [F.asc("LOCNUM"), F.asc("_e.losstype")], id_name)
    label = F.try_element_at(F.create_map(*[x for k, v in LOSSTYPE_LABELS.items() for x in (F.lit(k), F.lit(v))]), F.col("_e.losstype"))
    mode = F.when(F.col("_e.losstype") == 2, F.lit(3)).otherwise(F.lit(0))
    return long.select(
        *carried,
        F.col("_e.losstype").cast("int").alias("losstype"),
        F.col("_e.Value").alias("Value"),
        mode.cast("int").alias("COVGMODE"),
        label.cast("int").alias("labelid"),
        id_name,
    )


# Rules for filling the target tables' columns, in order of precedence.
GENERATED_IDS = {"loccvg": "LOCCVGID", "eqdet": "EQDETID"}
MAPPED = {
    "loccvg": {"LOCID": "LOCNUM", "VALUEAMT": "Value", "LOSSTYPE": "losstype", "LABELID": "labelid", "COVGMODE": "COVGMODE"},
    "eqdet": {"LOCID": "LOCNUM"},
}
BLANK = {
    "loccvg": (),
    "eqdet": ("MMI_VERSION", "RMSCLASS", "ISOCLASS", "ATCCLASS", "FIRECLASS", "USERCLASS",
              "ATCOCC", "SICOCC", "ISOOCC", "IBCOCC", "USEROCC"),
}
FAR_FUTURE = "9999-12-31 00:00:00"


def specific_defaults(peril: int = 1, currency: str = "USD") -> dict[str, dict[str, str]]:
    """Per-table default values (as text) for columns the source does not supply."""
    return {
        "loccvg": {
            "ISVALID": "1", "PERIL": str(peril), "BIPOI": "12",
            "LIMITCUR": currency, "DEDUCTCUR": currency, "VALUECUR": currency, "NONRANKINGDEDUCTCUR": currency,
        },
        "eqdet": {
            "PCNTCOMPLT": "100", "ISVALID": "1", "DI": "-1",
            "STARTDATE": FAR_FUTURE, "YEARUPGRAD": FAR_FUTURE, "YEARSPNKLR": FAR_FUTURE, "COMPDATE": FAR_FUTURE,
            "NONRANKINGSITEDEDCUR": currency, "NONRANKINGCOMBINEDDEDCUR": currency, "SITEDEDCUR": currency,
            "COMBINEDLIMCUR": currency, "COMBINEDDEDCUR": currency, "SITELIMCUR": currency,
        },
    }


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    """``mapping[key]`` as a literal map lookup; null for a missing key."""
    return F.try_element_at(F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv]), key)


def _in(col: Column, values) -> Column:
    values = list(values)
    return col.isin(values) if values else F.lit(False)


def target_column_rules(load_columns: DataFrame, peril: int = 1, currency: str = "USD") -> DataFrame:
    """For every target column: the rule that fills it (first match wins) and its value as text."""
    t, c = F.col("table_name"), F.col("column_name")
    defaults = specific_defaults(peril, currency)
    branches: list[tuple[Column, str, Column]] = []
    for table in ("loccvg", "eqdet"):
        is_t = t == table
        branches.append((is_t & (c == GENERATED_IDS[table]), "generated", F.lit(None).cast("string")))
        branches.append((is_t & _in(c, MAPPED[table]), "mapped", _lookup(MAPPED[table], c)))
    branches.append((F.col("is_foreign_key"), "skipped", F.lit(None).cast("string")))
    for table in ("loccvg", "eqdet"):
        branches.append(((t == table) & _in(c, BLANK[table]), "blank", F.lit(" ")))
    for table in ("loccvg", "eqdet"):
        d = defaults[table]
        branches.append(((t == table) & _in(c, d), "default", _lookup(d, c)))
    expr_rule = None
    expr_value = None
    for cond, name, val in branches:
        expr_rule = F.when(cond, F.lit(name)) if expr_rule is None else expr_rule.when(cond, F.lit(name))
        expr_value = F.when(cond, val) if expr_value is None else expr_value.when(cond, val)
    rule = expr_rule.otherwise(F.lit("zero"))
    value = expr_value.otherwise(F.lit("0"))
    return load_columns.select("table_name", "column_name", "ordinal", rule.alias("Rule"), value.alias("Value"))


SPARK_TYPES = {"bigint": "bigint", "int": "int", "float": "double", "varchar": "string", "datetime": "timestamp_ntz"}


@dataclass(frozen=True)
class ColumnRule:
    column_name: str
    ordinal: int
    data_type: str
    rule: str
    value: str | None
    is_nullable: bool = True


def resolve_rules(load_columns: DataFrame, table: str, peril: int = 1, currency: str = "USD") -> list[ColumnRule]:
    """The rules of one target table, read once from the (small, fixed-size) catalog."""
    rules = target_column_rules(load_columns, peril, currency).where(F.col("table_name") == table)
    types = load_columns.where(F.col("table_name") == table).select("column_name", "data_type", "is_nullable")
    rows = rules.join(types, "column_name").orderBy("ordinal").collect()
    if not rows:
        raise ValueError(f"target table {table!r} has no columns in the catalog")
    return [ColumnRule(r["column_name"], r["ordinal"], r["data_type"], r["Rule"], r["Value"], bool(r["is_nullable"])) for r in rows]


def not_null_columns(rules: Sequence[ColumnRule]) -> list[str]:
    """Target columns that reject nulls and that the load writes."""
    return [r.column_name for r in rules if not r.is_nullable and r.rule != "skipped"]


def project_to_target(source: DataFrame, rules: Sequence[ColumnRule], id_source: str, shard_size: int) -> DataFrame:
    """One row per source row in the target's column order, with a 0-based ``Shard`` first.

    Mapped columns the source lacks and unmapped foreign keys are left out;
    nulls stay real nulls. ``Shard = (id - 1) div shard_size``.
    """
    cols = []
    for r in rules:
        spark_type = SPARK_TYPES.get(r.data_type, "string")
        if r.rule == "generated":
            cols.append(F.col(id_source).cast(spark_type).alias(r.column_name))
        elif r.rule == "mapped":
            if r.value in source.columns:
                cols.append(F.col(r.value).cast(spark_type).alias(r.column_name))
        elif r.rule == "skipped":
            continue
        else:
            cols.append(F.lit(r.value).cast(spark_type).alias(r.column_name))
    shard = ((F.col(id_source) - 1) / F.lit(shard_size)).cast("bigint").cast("int")
    return source.select(shard.alias("Shard"), *cols)


def eqdet_rows(locations: DataFrame, load_columns: DataFrame, peril: int = 1, shard_size: int = 10000, currency: str = "USD") -> DataFrame:
    """One defaulted earthquake-detail row per location row, ids 1..n in LOCNUM order."""
    if peril != 1:
        raise ValueError("earthquake detail rows exist for peril 1 only")
    numbered = number_rows(locations.select("LOCNUM"), [F.asc("LOCNUM")], "EQDETID")
    return project_to_target(numbered, resolve_rules(load_columns, "eqdet", peril, currency), "EQDETID", shard_size)


def loccvg_rows(locations: DataFrame, load_columns: DataFrame, peril: int = 1, shard_size: int = 30000, currency: str = "USD") -> DataFrame:
    """Coverage rows of the peril mapped onto the ``loccvg`` target columns."""
    cov = coverage_rows(locations, peril)
    return project_to_target(cov, resolve_rules(load_columns, "loccvg", peril, currency), "LOCCVGID", shard_size)


def caller_rules(load_rules: DataFrame, table: str) -> list[ColumnRule]:
    """How the caller wants the columns of any target ``table`` filled, in the target's order.

    ``load_rules`` has a row for each target column. The first rule that fits counts: the generated id (named after
    the table), the source column, none for a foreign key, the caller's null, blank and zero lists, a default, 0.
    """
    rule = (F.when(F.col("column_name") == table.upper() + "ID", "generated").when(F.col("source_column").isNotNull(), "mapped")
            .when(F.col("is_foreign_key"), "skipped").when(F.col("in_null_list"), "null").when(F.col("in_blank_list"), "blank").when(F.col("in_zero_list"), "zero")
            .when(F.col("specific_default").isNotNull(), "default").otherwise("zero"))
    value = F.when(F.col("rule") == "mapped", F.col("source_column")).when(F.col("rule") == "blank", " ") \
        .when(F.col("rule") == "zero", "0").when(F.col("rule") == "default", F.col("specific_default"))
    rows = load_rules.where(F.col("table_name") == table).withColumn("rule", rule).withColumn("value", value).orderBy("ordinal").collect()
    if not rows:
        raise ValueError(f"no rules for target table {table!r}")
    return [ColumnRule(r["column_name"], r["ordinal"], r["data_type"], r["rule"], r["value"], bool(r["is_nullable"])) for r in rows]


def load_target(locations: DataFrame, load_rules: DataFrame, table: str, root: str, targets: int, shard_size: int = 10000) -> DataFrame:
    """Load every location row into ``table`` by the caller's rules and return what was loaded.

    Rows are numbered in LOCNUM order; shard ``i`` replaces the rows of target ``root/Shard=i``. Nothing is written
    if there are fewer targets than shards, or if a row has a value that did not parse or a null that the table rejects.
    """
    rules = caller_rules(load_rules, table)
    if MALFORMED in locations.columns:
        bad = locations.where(F.col(MALFORMED).isNotNull()).select(MALFORMED).first()
        if bad:
            raise RejectedRowsError(f"the location file has values that do not parse, such as in {bad[0]}")
    number = f"{table.upper()}ID"
    rows = project_to_target(number_rows(locations, [F.asc("LOCNUM")], number), rules, number, shard_size)
    if shard_count(rows) > targets:
        raise TargetCountError(f"{shard_count(rows)} shards but only {targets} targets")
    load_shards_parquet(rows, root, not_null_columns(rules))
    return rows.sparkSession.read.schema(rows.schema).parquet(root).select(rows.columns)
