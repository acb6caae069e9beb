"""Brute-force single-process versions of the ranking and text operators, for tests only."""

from __future__ import annotations

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import regex

WEIGHTS = {"view": 1.0, "like": 2.0, "add_to_cart": 3.0, "review": 4.0, "purchase": 5.0}


def half_up(x: float, d: int = 6) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


def terms_of(name, description, stop) -> Counter:
    text = f"{name or ''} {description or ''}".lower()
    toks = [t for t in regex.findall(r"[\p{L}\p{N}_]{2,}", text) if t not in stop]
    return Counter(toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])])


def cosine_matrix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    na = np.linalg.norm(a, axis=1, keepdims=True)
    nb = np.linalg.norm(b, axis=1, keepdims=True)
    an = np.divide(a, na, out=np.zeros_like(a), where=na > 0)
    bn = np.divide(b, nb, out=np.zeros_like(b), where=nb > 0)
    return an @ bn.T


def top_k(qids, iids, scores, k, exclude_self=False, exclude=None):
    """{qid: [(iid, rounded score), ...]} ranked by rounded score desc, iid asc."""
    out = {}
    order = sorted(range(len(iids)), key=lambda j: iids[j])
    for r, q in enumerate(qids):
        cands = []
        for j in order:
            if exclude_self and iids[j] == q:
                continue
            if exclude and iids[j] in exclude.get(q, ()):
                continue
            cands.append((-half_up(scores[r, j]), iids[j]))
        cands.sort()
        out[q] = [(i, -s) for s, i in cands[:k]]
    return out


def idf(n, df):
    return math.log((1 + n) / (1 + df)) + 1
