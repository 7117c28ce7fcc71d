"""Declared-constraint checks: primary keys, foreign keys, the status domain and
declared types and widths.

Parquet tables do not enforce constraints, so each check is a query returning
the violations.  Every check reads a table once; key checks aggregate by key
first, so their joins see one row per distinct key value.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import schema as S
from starmart.functions import key_text
from starmart.functions.keys import without_parent


def _union_all(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def primary_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Primary-key values (the first column) that are NULL or held by two or more
    rows, per table, with their row counts; all NULL keys form one row."""
    parts = []
    for name, df in tables.items():
        key = S.PRIMARY_KEYS[name]
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            counts.where(F.col(key).isNull() | (F.col("row_count") > 1))
            .select(F.lit(name).alias("table_name"), key_text(F.col(key)).alias("key_value"),
                    "row_count"))
    return _union_all(parts)


PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, COUNT(*) AS row_count "
    f"FROM {name} GROUP BY {key} HAVING {key} IS NULL OR COUNT(*) > 1"
    for name, key in S.PRIMARY_KEYS.items())


def foreign_key_violations(tables: Mapping[str, DataFrame],
                           links: Iterable[tuple[str, str, str, str]] = S.FOREIGN_KEYS) -> DataFrame:
    """Non-NULL child key values with no parent row, per declared link, with the
    number of child rows holding each value."""
    parts = []
    for child, column, parent, parent_column in links:
        counts = (tables[child].where(F.col(column).isNotNull())
                  .groupBy(column).agg(F.count(F.lit(1)).alias("row_count")))
        missing = without_parent(counts, column, tables[parent], parent_column)
        parts.append(missing.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            key_text(F.col(column)).alias("key_value"), "row_count"))
    return _union_all(parts)


FOREIGN_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{column}' AS child_column, "
    f"CAST(c.{column} AS VARCHAR) AS key_value, COUNT(*) AS row_count "
    f"FROM {child} c WHERE c.{column} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column}) "
    f"GROUP BY c.{column}"
    for child, column, parent, parent_column in S.FOREIGN_KEYS)


def enum_violations(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Rows whose ``column`` is non-NULL and none of ``allowed`` exactly (case and
    blanks matter); NULL is allowed."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)))


ENUM_VIOLATIONS_SQL = """
SELECT * FROM dim_customers
WHERE account_status IS NOT NULL AND account_status NOT IN ('Active', 'Inactive', 'OnHold')
"""


def _type_failure(df: DataFrame, table: str, field: T.StructField) -> Column | None:
    """Expression true where a cell does not fit the declared type or width."""
    column = F.col(field.name)
    actual = df.schema[field.name].dataType
    failures = []
    if actual != field.dataType and not isinstance(field.dataType, T.StringType):
        converted = column.try_cast(field.dataType)
        failures.append(converted.isNull())
        if isinstance(actual, (T.DecimalType, T.FloatType, T.DoubleType)):
            failures.append(converted.cast(actual) != column)
    width = S.TEXT_WIDTHS.get((table, field.name))
    if width is not None:
        failures.append(F.char_length(column.cast(T.StringType())) > width)
    if not failures:
        return None
    failed = failures[0]
    for more in failures[1:]:
        failed = failed | more
    return column.isNotNull() & F.coalesce(failed, F.lit(True))


def type_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per cell that does not fit its declared type, width or range:
    table, the row's key as text, the column and the offending value as text.
    Each table is read once; failing cells are gathered into an array per row
    and exploded, so clean rows produce nothing."""
    parts = []
    for table, df in tables.items():
        declared = S.TABLES[table]
        key = declared.fields[0].name
        cells = []
        for field in declared.fields:
            failed = _type_failure(df, table, field)
            if failed is not None:
                cells.append(F.when(failed, F.struct(
                    F.lit(field.name).alias("column_name"),
                    F.col(field.name).cast(T.StringType()).alias("value"))))
        if not cells:
            continue
        bad = F.filter(F.array(*cells), lambda cell: cell.isNotNull())
        exploded = df.select(key_text(F.col(key)).alias("key_value"), F.explode(bad).alias("cell"))
        parts.append(exploded.select(F.lit(table).alias("table_name"), "key_value",
                                     "cell.column_name", "cell.value"))
    return _union_all(parts)


TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, CAST({S.PRIMARY_KEYS[table]} AS VARCHAR) AS key_value, "
    f"'{column}' AS column_name, CAST({column} AS VARCHAR) AS value "
    f"FROM {table} WHERE length({column}) > {width}"
    for (table, column), width in S.TEXT_WIDTHS.items())


# The calendar attributes and the rule each follows from the day itself.
CALENDAR_RULES = {
    "year": lambda day: F.year(day),
    "quarter": lambda day: F.quarter(day),
    "month": lambda day: F.month(day),
    "month_name": lambda day: F.date_format(day, "MMMM"),
    "day_of_week": lambda day: F.date_format(day, "EEEE"),
}


def calendar_violations(dates: DataFrame) -> DataFrame:
    """Calendar cells that disagree with their own day: year, calendar quarter,
    month, full English month name and weekday name, as (date_id, column_name,
    stored_value, expected_value).  One pass, one row per wrong cell."""
    day = F.col("date_id")
    cells = [F.when(~F.col(column).cast(T.StringType()).eqNullSafe(rule(day).cast(T.StringType())),
                    F.struct(F.lit(column).alias("column_name"),
                             F.col(column).cast(T.StringType()).alias("stored_value"),
                             rule(day).cast(T.StringType()).alias("expected_value")))
             for column, rule in CALENDAR_RULES.items()]
    wrong = F.filter(F.array(*cells), lambda cell: cell.isNotNull())
    return dates.select("date_id", F.explode(wrong).alias("cell")).select(
        "date_id", "cell.column_name", "cell.stored_value", "cell.expected_value")


CALENDAR_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT date_id, '{column}' AS column_name, CAST({column} AS VARCHAR) AS stored_value, "
    f"CAST({expected} AS VARCHAR) AS expected_value FROM dim_dates "
    f"WHERE CAST({column} AS VARCHAR) IS DISTINCT FROM CAST({expected} AS VARCHAR)"
    for column, expected in (("year", "year(date_id)"), ("quarter", "quarter(date_id)"),
                             ("month", "month(date_id)"), ("month_name", "monthname(date_id)"),
                             ("day_of_week", "dayname(date_id)")))
