"""The windowed stream plans: JVM-only expressions and stateful operators."""

from __future__ import annotations

import contextlib
import io

from logweave.jobs import streams as S
from logweave.plans import reports as R
from logweave.sources.messages import topic_lines_batch
from logweave.streaming.windowed import window_key_counts


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=True)
    return out.getvalue()


def test_windowed_counts_plan(spark, odd):
    lines = topic_lines_batch(spark, S.captured_topic(odd))
    reports = {"pv": R.page_views_by_ip(), "top": R.top_articles(), "ref": R.direct_vs_referred()}
    plan = _plan(window_key_counts(lines, reports, "msg_ts"))
    assert "Expand" in plan  # grouping sets: one aggregation for all reports
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan
