"""Token and line rules, checked on hand-made lines with known answers."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F

from quire.functions.tokens import cr_pieces, drop_file_bom, tokens

CASES = [
    ("a b a", ["a", "b", "a"]),
    ("The the the.", ["The", "the", "the."]),
    ("a  a", ["a", "", "a"]),
    (" a", ["", "a"]),
    ("a a  ", ["a", "a"]),
    ("", [""]),
    ("   ", []),
    ("a\ta", ["a\ta"]),
    ("é x é", ["é", "x", "é"]),
    ("a,b (c)", ["a,b", "(c)"]),
    ("a \t", ["a", "\t"]),
    ("  x", [" ", "x"]),
]


def java_split(line: str) -> list[str]:
    """Java's String.split(" "): trailing empty strings removed, except that
    splitting the empty string gives one empty string."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokens_match_java_rules(spark):
    df = spark.createDataFrame([Row(i=i, line=s) for i, (s, _) in enumerate(CASES)])
    got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
    for i, (line, expected) in enumerate(CASES):
        assert got[i] == expected, line
        assert java_split(line) == expected, line


def test_tokens_null_line(spark):
    df = spark.createDataFrame([(None,)], "line string")
    assert df.select(tokens("line").alias("t")).first().t is None


def test_cr_pieces_and_bom(spark):
    rows = [
        (1, "\ufeffa b\r"),
        (2, "c\rd"),
        (3, "\r"),
        (4, "x\r\r"),
        (5, "\ufeffkeep"),
        (6, ""),
    ]
    df = spark.createDataFrame(rows, "line_no int, value string")
    got = {
        r.line_no: r.p
        for r in df.select(
            "line_no", cr_pieces(drop_file_bom("value", F.col("line_no") == 1)).alias("p")
        ).collect()
    }
    assert got == {
        1: ["a b"],
        2: ["c", "d"],
        3: [""],
        4: ["x", ""],
        5: ["\ufeffkeep"],
        6: [""],
    }


def test_random_lines_against_java_split(spark):
    import random

    rnd = random.Random(7)
    alphabet = ["a", "b", " ", " ", "\t", "é", ",", ""]
    lines = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(400)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == java_split(s), repr(s)


def test_tokens_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    lines = st.text(alphabet=st.sampled_from(["a", "b", " ", "\t", "é", ",", "　"]), max_size=12)

    @settings(max_examples=60, deadline=None)
    @given(st.lists(lines, min_size=1, max_size=40))
    def check(batch):
        df = spark.createDataFrame([(i, s) for i, s in enumerate(batch)], "i int, line string")
        got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
        for i, s in enumerate(batch):
            assert got[i] == java_split(s)
            assert " ".join(got[i]) == s.rstrip(" ")

    check()
