"""Published section tables and HTML reports against slow, plain versions of the same rules."""

import html
import re
from collections import defaultdict

from fleetmerge import jobs
from fleetmerge.plans import publish
from fleetmerge.plans.fleet import Fleet

from .conftest import data_dir

AS_OF = "2026-01-15"


TYPED = {"bigint": int, "double": float, "boolean": lambda v: v.lower() == "true", "string": lambda v: v.replace("\r\n", "\n")}


def test_names_that_differ_only_in_case_stay_apart():
    assert publish.sql_names(["Name", "name", "NAME 2", "row_no", "%"], publish.ROW_COLUMNS) == {
        "Name": "name", "name": "name_2", "NAME 2": "name_2_2", "row_no": "row_no_2", "%": "unnamed"
    }


def test_documents(spark, tmp_path, name="odd"):
    fleet = Fleet(spark, data_dir(name), reuse=True)
    order = {r.placeholder: r.spec_no for r in fleet.specs.where("spec_set = 'standard'").collect()}
    escape = lambda text: html.escape(text, quote=False)
    texts, tables, charts = defaultdict(dict), defaultdict(lambda: defaultdict(dict)), defaultdict(list)
    for r in jobs.resolved_template_text(spark, data_dir(name), AS_OF).collect():
        texts[r.file_name, r.block_no][r.run_no] = r.text
    for r in jobs.template_report_cells(spark, data_dir(name)).collect():
        tables[r.file_name, r.placeholder][r.row_no][r.col_no] = (r.header, r.text)
    for r in sorted(jobs.template_chart_slices(spark, data_dir(name)).collect(), key=lambda r: r.slice_no):
        charts[r.file_name, r.placeholder].append(r)
    blocks, shown = defaultdict(dict), {}
    for (file_name, block_no), runs in texts.items():
        blocks[file_name][block_no] = f"<p>{escape(''.join(runs[n] for n in sorted(runs)))}</p>"
    n_tables, n_charts = defaultdict(int), defaultdict(int)
    for r in fleet.bindings().collect():
        if r.kind == "chart":
            shown[r.file_name, r.block_no] = max(shown.get((r.file_name, r.block_no), (-1, "")), (order[r.placeholder], r.placeholder))
            continue
        n_tables[r.file_name] += 1
        held = tables[r.file_name, r.placeholder]
        lines = [[f"<th>{escape(held[0][c][0])}</th>" for c in sorted(held[0])]] if held else []
        lines += [[f"<td>{escape(held[n][c][1])}</td>" for c in sorted(held[n])] for n in sorted(held)]
        blocks[r.file_name][r.block_no] = "<table>" + "".join(f"<tr>{''.join(line)}</tr>" for line in lines) + "</table>"
    for (file_name, block_no), (_, placeholder) in shown.items():
        n_charts[file_name] += 1
        slices = charts[file_name, placeholder]
        items = [escape(slices[0].title), *(f"{escape(s.label)}: {s.share * 100:.2f}%" for s in slices)]
        blocks[file_name][block_no] += "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"
    want = {
        (r.file_name, r.instance, n_tables[r.file_name], n_charts[r.file_name], "".join(blocks[r.file_name][n] for n in sorted(blocks[r.file_name])))
        for r in fleet.matched().collect()
    }
    got = {tuple(row) for row in jobs.report_documents(spark, data_dir(name), AS_OF, output=str(tmp_path / "documents")).collect()}
    assert got == want and any(charts for _, _, _, charts, _ in want)
