"""Section names, instance keys and the template filter."""

from pyspark.sql import functions as F

from fleetmerge.functions.naming import instance_key, is_word_template, section_name

EXAMPLES = {
    "H-Top Waits-35-202501010000.csv": "Top Waits",
    "H$I-db-DQ-70-Overall Index Usage - Reads-202501010000.csv": "Reads",
    "12-34.csv": "34",
    "---.csv": "---",
    "DC-SQL06$DBCF-DQ-42-CPU Utilization History.csv": "CPU Utilization History",
    "DC-SQL06$DBCF-DQ-64-Buffer Usage-202512111511291129.csv": "Buffer Usage",
    "HOST-DQ-7-Version Info-35.csv": "Version Info",
    "A-123456.csv": "A",
    "123456.csv": "123456",
    "x-  -y.csv": "y",
    "title-12345.csv": "title",
    "title-٣٣٣٣٣٣.csv": "title",
    "Title-35-202601050011000000.csv": "Title",
    "35-202601050011000000.csv": "35",
    "é-ö.csv": "ö",
    "Title-ö-202601050011000000.csv": "ö",
    "Title - part .old.csv": "part .old",
    ".csv": ".csv",
    "H-DQ-1-" + "A very long title that goes past the limit" + "-202601010000000000.csv": "A very long title that goes pas",
    "H-Ünïcode Tïtle-202601010000000000.csv": "Ünïcode Tïtle",
}


def _names(spark, names, expr):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    return {r.name: r.out for r in df.select("name", expr(F.col("name")).alias("out")).collect()}


def test_examples(spark):
    assert _names(spark, list(EXAMPLES), section_name) == EXAMPLES


def test_instance_keys_and_filter(spark):
    keys = _names(spark, ["HC_INS7_v2.DOCX", "HC_ins7_v2.docx", "Report_INS00001RWMBGF_202608_0x0.docx", "Summary_p000_fleet.docx", "INSX.docx"], instance_key)
    assert keys == {
        "HC_INS7_v2.DOCX": "INS7",
        "HC_ins7_v2.docx": None,
        "Report_INS00001RWMBGF_202608_0x0.docx": "INS00001RWMBGF",
        "Summary_p000_fleet.docx": None,
        "INSX.docx": "INSX",
    }
    kept = _names(spark, ["a.docx", "b.DOCX", "~$a.docx", "c.doc", "d.pdf", "e.docx.bak"], is_word_template)
    assert kept == {"a.docx": True, "b.DOCX": True, "~$a.docx": False, "c.doc": False, "d.pdf": False, "e.docx.bak": False}
