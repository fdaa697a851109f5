"""Test that parsed records do not depend on how a file's lines are split into blocks."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import lit, transform, when

from ringledger.functions.csv_syntax import BACKSLASH_SYNTAX, LENIENT_SYNTAX
from ringledger.operators.records import split_blocks
from tests import model
from tests.support import make_df, collect_tuples

# Synthetic fragments for building valid and malformed CSV. "|" marks a line ending between blocks.
CSV_FRAGMENTS = ["a", " ", ",", '"', ',"', '",', '""', "\\", "\r", "\n", "|", "|", "|"]


@pytest.mark.parametrize(
    ("syntax", "remote"), [(BACKSLASH_SYNTAX, False), (LENIENT_SYNTAX, True)]
)
@pytest.mark.parametrize("line_end", ["\n", "\r"])
def test_block_parsing_matches_whole_file_parsing(
    spark, tmp_path, syntax, remote, line_end
):
    rng = Random(5)
    texts = {
        "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(16))) for _ in range(20_000)
    }
    rows = [(text, *block) for text in texts for block in enumerate(text.split("|"))]
    blocks_df = make_df(spark, "file_name string, position bigint, text string", rows)

    records_df = split_blocks(
        blocks_df.withColumn("line_end", lit(line_end)), syntax, str(tmp_path)
    )
    fields = transform(
        "records", lambda record: when(~syntax.is_broken(record), syntax.fields(record))
    )
    sorted_rows = sorted(
        collect_tuples(records_df.select("file_name", "position", fields))
    )

    actual = {
        text: [record for _, _, records in file_rows for record in records]
        for text, file_rows in groupby(sorted_rows, lambda row: row[0])
    }
    for text in texts:
        records, is_malformed = model.parse(text.replace("|", line_end), remote)
        assert None in actual[text] if is_malformed else actual[text] == records, repr(
            text
        )
