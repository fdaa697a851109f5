from datetime import datetime

import pytest

from ringledger.operators.cleaning import (
    ColumnMismatchError,
    align_by_name,
    clean_and_cast,
    sanitize_columns,
)
from ringledger.schema import CALL_COLUMNS, CALL_SCHEMA
from tests.support import make_df


def get_single_row(df):
    [row] = df.toArrow().to_pylist()
    return row


def test_cleaning_renames_casts_and_derives_columns(spark):
    raw_df = make_df(
        spark,
        "` Date Appel ` string, `Heure-Appel` string, `Numero Court` string, `N° Tél` string",
        [("2024-12-30", " 9:05", "0320", " x\t")],
    )
    assert get_single_row(clean_and_cast(sanitize_columns(raw_df))) == {
        "date_appel": datetime(2024, 12, 30),
        "heure_appel": "9:05",
        "numero_court": 320,
        "n_tl": "x",
        "semaine": 1,
        "datetime_appel": datetime(2024, 12, 30, 9, 5),
    }


def test_cleaning_rules_apply_only_to_existing_columns(spark):
    raw_df = make_df(
        spark, "heure_appel string, name string, size int", [("NA", " NA ", 3)]
    )
    assert get_single_row(clean_and_cast(raw_df, keep=["name"])) == {
        "heure_appel": None,
        "name": " NA ",
        "size": 3,
    }


def test_rejects_duplicate_sanitized_column_names(spark):
    with pytest.raises(ColumnMismatchError, match="date_appel"):
        sanitize_columns(make_df(spark, "`Date Appel` string, `date-appel` string", []))


def test_aligns_columns_to_schema_by_name(spark):
    aligned_df = align_by_name(
        make_df(spark, "agent string, indice int", [("A", 1)]), CALL_SCHEMA
    )
    assert aligned_df.dtypes == make_df(spark, CALL_SCHEMA, []).dtypes
    assert get_single_row(aligned_df) == dict.fromkeys(CALL_COLUMNS) | {
        "agent": "A",
        "indice": 1,
    }

    with pytest.raises(ColumnMismatchError, match="team"):
        align_by_name(make_df(spark, "team string", []), CALL_SCHEMA)
