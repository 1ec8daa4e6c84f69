"""Texts are worked on in bounded pieces, and results leave early."""

from __future__ import annotations

import pyarrow as pa

from gridlens.llm import common


def test_results_leave_before_the_whole_batch_is_done():
    seen = []
    found = common.answers(iter([pa.array(["a"] * 1200 + [None]), pa.array([], pa.string())]), lambda texts: seen.extend(texts) or texts, pa.string())
    assert len(next(found)) == len(seen) == common.ROWS_AT_A_TIME
    rest = [len(values) for values in found]
    assert sum(rest) == 1201 - common.ROWS_AT_A_TIME and rest[-1] == 0 and seen[-1] is None
