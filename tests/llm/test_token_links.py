"""Token alignment against a plain version, on made-up rows."""

import hashlib
import json

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from orderlake.llm import token_links


@given(st.lists(st.tuples(st.lists(st.integers(1, 4), min_size=1), st.lists(st.integers(1, 4), min_size=1)), min_size=1))
def test_merge_finds_all_common_ends(texts):
    """Token sizes of made-up texts; the shorter side of each is filled up with one more token."""
    a, b, stops, start = [], [], [], 0
    for x, y in texts:
        total = max(sum(x), sum(y))
        x, y = ([*z, total - sum(z)] if sum(z) < total else z for z in (x, y))
        a += (start + np.cumsum(x)).tolist()
        b += (start + np.cumsum(y)).tolist()
        start += total
        stops.append(start)
    both = sorted(set(a) & set(b))
    x, y = token_links.merge(np.array(a), np.array(b), np.array(stops))
    assert x.tolist() == [a.index(e) + 1 for e in both]
    assert y.tolist() == [b.index(e) + 1 for e in both]
