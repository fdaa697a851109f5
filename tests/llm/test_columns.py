from ringledger.llm.columns import TERM, extract_terms, sanitize_text
from tests.support import assert_same_rows, make_df


def test_terms_split_on_non_alphanumeric_ascii(spark):
    expected = {None: [], "": []}
    for char in [
        *map(chr, range(0x180)),
        "\N{KELVIN SIGN}",
        "\N{LINE SEPARATOR}",
        "🙂",
    ]:
        if not char.isascii():
            expected[f"A{char}b"] = [f"a{char}b"]
        else:
            expected[f"A{char}b"] = (
                [f"a{char.lower()}b"] if char.isalnum() else ["a", "b"]
            )

    texts_df = make_df(spark, "text string", zip(expected))
    assert_same_rows(
        texts_df.select("text", extract_terms(sanitize_text())), expected.items()
    )


def test_term_pattern_avoids_sequential_range_checks_in_java():
    assert "-" not in TERM
