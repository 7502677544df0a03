"""Choosing, filtering and reshaping the columns of a dataset."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from keelwatch.functions.numeric import (
    all_of,
    as_column,
    double,
    finite_or_null,
    is_finite,
)
from keelwatch.operators.staging import create_literal_df

COLUMN = "column_name"


def type_class(data_type: DataType) -> str:
    """Whether a type is numeric, categorical, datetime or other."""
    if isinstance(data_type, NumericType):
        return "numeric"
    if isinstance(data_type, StringType):
        return "categorical"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "datetime"
    return "other"


def columns_of_type(
    rows: DataFrame, wanted: str, exclude: Sequence[str] = ()
) -> list[str]:
    """The columns of one type class, without those set aside, such as keys and the target."""
    return [
        f.name
        for f in rows.schema
        if type_class(f.dataType) == wanted and f.name not in exclude
    ]


def is_floating(rows: DataFrame, name: str) -> bool:
    """Whether a column can hold NaN and infinities."""
    return isinstance(rows.schema[name].dataType, (FloatType, DoubleType))


def nullify_non_finite(rows: DataFrame, name: str) -> Column:
    """A column in its own type, with NaN and infinities turned into null."""
    return (
        F.when(is_finite(name), as_column(name))
        if is_floating(rows, name)
        else as_column(name)
    )


def filter_by_values(rows: DataFrame, **wanted: object) -> DataFrame:
    """The rows that equal every given value; a value of ``None`` sets no condition."""
    return rows.where(
        all_of(
            as_column(name) == value
            for name, value in wanted.items()
            if value is not None
        )
    )


def computed_once(value: Column) -> Column:
    """A costly value as a one-row generator, which the optimizer cannot copy into later filters and expressions."""
    return F.explode(F.array(value))


def stack(
    names: Sequence[str],
    fields: Callable[[str], Mapping[str, Column]],
    label: str = COLUMN,
) -> Column:
    """A generator of one row per name, holding the name under ``label`` and its ``fields``."""
    return F.inline(labelled_structs(names, fields, label))


def labelled_structs(
    names: Sequence[str],
    fields: Callable[[str], Mapping[str, Column]],
    label: str = COLUMN,
) -> Column:
    """An array with one struct per name, holding the name under ``label`` and its ``fields``."""
    return F.array(
        *(
            F.struct(
                F.lit(name).alias(label),
                *(value.alias(key) for key, value in fields(name).items()),
            )
            for name in names
        )
    )


def unpivot_finite(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """One row (``column_name``, ``value``) per finite value of the numeric columns."""
    cells = rows.select(
        *keep, stack(columns, lambda name: {"value": finite_or_null(name)})
    )
    return cells.where(F.col("value").isNotNull())


def unpivot_typed(
    rows: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    label: str = COLUMN,
) -> DataFrame:
    """One row per value that is not missing: a ``number`` from numeric columns, a ``text`` from all others."""
    numeric = columns_of_type(rows, "numeric")

    def value(name: str) -> dict[str, Column]:
        if name in numeric:
            return {"number": finite_or_null(name), "text": F.lit(None).cast("string")}
        return {"number": double(None), "text": as_column(name).cast("string")}

    return rows.select(*keep, stack(columns, value, label)).where(
        "number IS NOT NULL OR text IS NOT NULL"
    )


def column_names_df(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The names as a table, to give a result row also to columns without any value."""
    return create_literal_df(
        rows.sparkSession, [(name,) for name in columns], f"{COLUMN} string"
    )


def find_schema_violations(rows: DataFrame, expected: Mapping[str, str]) -> DataFrame:
    """The expected columns that are missing or whose type name does not contain the expected text.

    So ``int`` accepts ``bigint``. Columns that are not expected pass.
    """
    actual = dict(rows.dtypes)
    found = [
        (
            name,
            "type_mismatch" if name in actual else "missing_column",
            wanted,
            actual.get(name),
        )
        for name, wanted in expected.items()
        if name not in actual or wanted.lower() not in actual[name]
    ]
    schema = (
        f"{COLUMN} string, problem string, expected_type string, actual_type string"
    )
    return create_literal_df(rows.sparkSession, found, schema)
