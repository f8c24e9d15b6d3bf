"""Sources and sinks by round trip through fresh scratch folders, on rows built here."""

import io
import os
import tempfile
import tracemalloc
import zipfile

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from meridian.plans import payments
from meridian.sources.csv import read_csv, read_csv_by_header, read_yearly_journals, write_csv


def scratch():
    return tempfile.mkdtemp(prefix="run-test-", dir="/tmp")


def test_csv_round_trip_keeps_awkward_text(spark):
    schema = T.StructType([T.StructField("host", T.StringType()), T.StructField("exact", T.BooleanType()),
                           T.StructField("category", T.StringType())])
    rows = [("пример.рф", True, "news, media"), ('q"uote.com', False, 'say "hi"'), ("a.com", False, "line\nbreak"),
            ("b.com", None, None), ("c.com", False, "")]
    df = spark.createDataFrame(rows, schema)
    out = os.path.join(scratch(), "rules")
    write_csv(df, out)
    with pytest.raises(AnalysisException):  # an existing folder is never deleted
        write_csv(df, out)
    back = read_csv(spark, out, schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_yearly_files_tagged_by_name(spark):
    root = scratch()
    with open(os.path.join(root, "2023.csv"), "w", encoding="utf-8") as fh:
        fh.write('Sourceid;Title;%Female;Areas;SJR Best Quartile\n1;"A; B";45,3;Nursing; Medicine;Q1\n2;;;;\n')
    with open(os.path.join(root, "2024.csv"), "w", encoding="utf-8") as fh:
        fh.write('Sourceid;Title;%Female;Areas;SJR Best Quartile\n3;"Say ""x""";99,5;Arts;-\n')
    got = sorted(map(tuple, read_yearly_journals(spark, os.path.join(root, "*.csv")).collect()))
    assert got == [(1, 2023, "A; B", "45,3", "Nursing", " Medicine"), (2, 2023, None, None, None, None),
                   (3, 2024, 'Say "x"', "99,5", "Arts", "-")]


def test_header_aligned_folder(spark):
    root = scratch()
    os.makedirs(os.path.join(root, "v1"))
    files = {
        "v1/report_1.csv": ',url,cats\n0,a.com,"{\'X\': \'n, m\'}"\n1,b.com,{}\n',
        "v1/report_2.csv": 'cats,url,\n"{\'Y\': \'g\'}",c.com,5\n',
        "v1/report_3.csv": ',url\n0,d.com\n',
        "v1/other.csv": ',url,cats\n0,e.com,{}\n',
    }
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = read_csv_by_header(spark, root, ["", "url", "cats"], rename={"": "row_index"}, types={"": "bigint"},
                             name_prefix="report_")
    rows = sorted(map(tuple, got.select("row_index", "src_file", "url", "cats").collect()))
    assert rows == [(0, "v1/report_1.csv", "a.com", "{'X': 'n, m'}"), (1, "v1/report_1.csv", "b.com", "{}"),
                    (5, "v1/report_2.csv", "c.com", "{'Y': 'g'}")]


def _tiny_xlsx(rows):
    def c(ref, v):
        if v is None:
            return ""
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        return f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>'

    strings = sorted({v for r in rows for v in r if isinstance(v, str)})
    sheet = "".join(
        f'<row r="{n}">' + "".join(c(f"{chr(65 + i)}{n}", v) for i, v in enumerate(r)) + "</row>"
        for n, r in enumerate(rows, start=1)
    )
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/'
                    f'2006/relationships"><sheets><sheet name="s" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/'
                    '2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        zf.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_dates_merge_once_per_payment(spark):
    root, out = scratch(), os.path.join(scratch(), "merged")
    head = ["id", "customer", "action_date"]
    styles = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><numFmts><numFmt numFmtId="170" '
              'formatCode="dd.mm.yyyy"/></numFmts><cellXfs><xf numFmtId="170"/></cellXfs></styleSheet>')
    books = {"a": [[1, "Анна", 45292.5], [2, "B", "05.01.2024 10:30"]], "b": [[2, "B", "05.01.2024 10:30"], [3, "C", "unknown"]]}
    for name, rows in books.items():
        buf = io.BytesIO(_tiny_xlsx([head, *rows]))
        with zipfile.ZipFile(buf) as plain:
            parts = {n: plain.read(n) for n in plain.namelist()}
        parts["xl/worksheets/sheet1.xml"] = parts["xl/worksheets/sheet1.xml"].replace(b'<c r="C2">', b'<c r="C2" s="0">')
        with zipfile.ZipFile(os.path.join(root, f"{name}.xlsx"), "w") as zf:
            for part, data in {**parts, "xl/styles.xml": styles}.items():
                zf.writestr(part, data)
    expected = [(1, "Анна", "2024-01-01 12:00:00"), (2, "B", "2024-01-05 10:30:00"), (3, "C", "None")]
    for _ in range(2):  # a second load adds nothing
        merged = payments.merge_workbooks(spark, root, out)
        assert sorted((r.id, r.customer, str(r.action_date)) for r in merged.collect()) == expected
