"""Learned models: held-out accuracy and structural properties."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from reviewkit.operators import graph_algorithms as GA
from reviewkit.sources import tables as T
from tests import graph_brute as GB


@pytest.fixture(scope="module")
def odd_tables(spark, odd_dir):
    return T.InputTables(spark, odd_dir)


def test_label_propagation_stays_inside_components(odd_tables, odd_dir):
    f = pd.read_parquet(f"{odd_dir}/friendships.parquet")
    comp = GB.components(list(zip(f.src, f.dst)))
    rows = GA.label_propagation_communities(odd_tables.friendships()).collect()
    assert {r.node for r in rows} == set(comp)
    assert all(comp[r.community] == comp[r.node] for r in rows)
