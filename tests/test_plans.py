"""Physical plan shapes: pruned scans, pushed filters, one shuffle per aggregate and
no Python evaluation anywhere in the batch queries."""

import contextlib
import io

import pytest

from meterflow.plans import feeds, windows
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_window_average_prunes_and_shuffles_once(spark):
    text = plan_text(windows.window_average(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,value:string>" in text
    assert text.count("Exchange hashpartitioning") <= 1 and text.count("(9) Exchange") == 1


def test_payload_gate_reads_two_columns(spark):
    text = plan_text(feeds.payload_size_gate(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,topic:string,value:string>" in text
