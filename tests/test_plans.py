"""Physical plans of the heavy jobs: no Python in the hot path, no cartesian products."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tillsync.operators import documents, extract, headers, reports, validate
from tillsync.sources.tables import Source

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [documents.receipt_documents, documents.receipt_json_outbox,
                                 validate.receipt_validation, reports.gst_summary_by_store_month,
                                 headers.series_sequence_gaps, reports.top_items_by_store])
def test_plan_has_no_python_or_cartesian_product(spark, sf001, job):
    plan = _plan(job(Source(spark, sf001)))
    for op in FORBIDDEN:
        assert op not in plan


def test_filters_reach_the_scan(spark, sf001):
    from tillsync.operators import invoices
    plan = _plan(invoices.invoices_since(Source(spark, sf001)))
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date," in plan
    assert "ReadSchema: struct<id:bigint,invnumber:string,date:timestamp" in plan


def test_receipt_model_is_computed_once_per_document_plan(spark, sf001):
    plan = _plan(documents.receipt_documents(Source(spark, sf001)))
    # the representative-header aggregate is one partial and one final step
    body = plan.split("===== Subqueries =====")[0]
    assert body.count("partial_max_by(") == 1


def _steps_above(df, column: str) -> list[str]:
    """Joins and aggregations between the scan of a column and the result, from the scan up."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    nodes = [(m.end(), m.string[m.end():]) for line in plan.splitlines()
             if (m := re.match(r"[ :]*[+:]- ", line))]
    at = next(i for i, (_, n) in enumerate(nodes) if n.startswith("Relation") and column in n)
    depth, steps = nodes[at][0], []
    for indent, node in reversed(nodes[:at]):
        if indent < depth:
            depth = indent
            steps += re.findall(r"^(Join \w+|Aggregate)", node)
    return steps


def test_lines_are_narrowed_before_they_are_aggregated(spark, sf001):
    docs = documents.receipt_documents(Source(spark, sf001))
    for column in ("itembasevalue", "receiptamt"):
        steps = _steps_above(docs, column)
        assert steps.index("Join LeftSemi") < steps.index("Aggregate")


def test_headers_are_narrowed_to_the_keys_before_other_joins(spark, sf001):
    rows = extract.voucher_by_number(Source(spark, sf001))
    assert _steps_above(rows, "voucherno")[0] == "Join LeftSemi"


def test_reduced_invoice_detail_sorts_its_lines_once(spark, sf001):
    from tillsync.operators import invoices
    rows = invoices.invoice_detail_reduced(Source(spark, sf001))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation .*salesinvoiceid", plan)) == 1
    # numbered first: the join and the count then find the lines in order
    assert _steps_above(rows, "salesinvoiceid") == ["Join Inner", "Join LeftOuter"]
    assert plan.index("Join Inner") < plan.index("row_number()")
