"""CSV parsing, quarantine checks and header renaming, on files built by the tests."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from fleetmerge.operators import ingest

SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
    ]
)

# Made-up exports for the test, including deliberately broken ones.
CASES = {
    "plain": b"a,b,c\n1,2,3\n4,5,6\n",
    "no_final_newline": b"a,b\n1,2",
    "trailing_comma": b"a,b\n1,\n",
    "quotes": b'a,b\n"x, y","say ""hi"""\n',
    "multiline": b'a,b\n"line1\nline2",2\n',
    "backslash": b'a,b\n"C:\\",x\n',
    "crlf": b"a,b\r\n1,2\r\n",
    "double_cr": b"a,b\r\r\n1,2\r\r\n3,4\r\r\n",
    "blank_lines": b"a,b\n\n1,2\n\n\n3,4\n",
    "null_tokens": b"a,b,c\nNULL,NONE,N/A\nnan,,None\n",
    "blanks_kept": b"a,b\n  x , y\n",
    "short_record": b"a,b,c\n1\n",
    "long_record": b"a,b\n1,2,3\n",
    "open_quote": b'a,b\n1,"never closed\n',
    "bad_utf8": b"a,b\n\xff\xfe,1\n",
    "empty": b"",
    "header_only": b"a,b,c\n",
    "repeated_names": b"a,a,b,a\n1,2,3,4\n",
    "blank_name": b"a,,b\n1,2,3\n",
    "quoted_empty": b'a,b\n"",x\n',
    "mid_field_quote": b'a,b\n5" disk,x\n',
    "unicode": "a,b\nĐà Nẵng,ß\n".encode("utf-8"),
}


def _frame(spark, contents):
    rows = [(i, f"INS1X/H$S-DQ-1-Case {name}-202601010000000000.csv", body, None) for i, (name, body) in enumerate(contents.items())]
    return spark.createDataFrame(rows, SCHEMA)


def _parsed(spark, contents):
    out = ingest.parse_exports(ingest.delivered_exports(_frame(spark, contents))).collect()
    by_name = {r.file_name.split("Case ")[1].rsplit("-", 1)[0]: r for r in out}
    return by_name


def test_specific_values(spark):
    got = _parsed(spark, CASES)
    assert got["quotes"].records == [["x, y", 'say "hi"']]
    assert got["backslash"].records == [["C:\\", "x"]]
    assert got["null_tokens"].records == [[None, "NONE", None], [None, None, None]]
    assert got["blanks_kept"].records == [["  x ", " y"]]
    assert got["repeated_names"].names == ["a", "a.1", "b", "a.2"]
    assert got["blank_name"].names == ["a", "Unnamed: 1", "b"]
    assert got["double_cr"].records == [["1", "2"], ["3", "4"]]
    assert got["header_only"].n_rows == 0 and got["header_only"].status == "ok"
    for broken in ["long_record", "open_quote", "bad_utf8", "empty"]:
        assert got[broken].status == "quarantined" and got[broken].error


texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=12)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(texts, min_size=3, max_size=3), min_size=1, max_size=6))
def test_round_trip_keeps_text(spark, rows):
    """Any table written with full quoting reads back field for field (null tokens aside)."""
    buf = io.StringIO()
    writer = csv.writer(buf, quoting=csv.QUOTE_ALL, lineterminator="\n")
    writer.writerow(["c0", "c1", "c2"])
    writer.writerows(rows)
    body = buf.getvalue().encode("utf-8")
    got = _parsed(spark, {"rt": body})["rt"]
    assert got.status == "ok"
    want = [[None if v in {"", "NULL", "NaN", "None", "nan", "null", "NA", "N/A", "n/a", "#N/A", "<NA>", "#NA", "-NaN", "-nan", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN", "#N/A N/A"} else v for v in r] for r in rows]
    assert [list(r) for r in got.records] == want
