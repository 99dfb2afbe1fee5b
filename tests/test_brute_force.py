"""Queries without an SQL statement, checked against plain pandas brute force."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from shelfcast.plans import catalog, quality


def _normal(text: str) -> str:
    return text.strip().lower()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_category_name_variants_brute_force(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    cats = pd.read_parquet(os.path.join(folder, "item_categories.parquet"))
    cats = cats[cats.category_name.notna()]
    expected = {}
    for norm, group in cats.groupby(cats.category_name.map(_normal)):
        names = sorted(set(group.category_name))
        if len(names) >= 2:
            expected[norm] = (len(names), names, sorted(set(group.category_id)))
    got = {r.normal_name: (r.n_names, r.names, r.category_ids)
           for r in catalog.category_name_variants(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_status_variants_brute_force(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    log = pd.read_parquet(os.path.join(folder, "problem_log.parquet"))
    log = log[log.status.notna()]
    expected = {}
    for norm, group in log.groupby(log.status.map(_normal)):
        spellings = sorted(set(group.status))
        if len(spellings) >= 2:
            expected[norm] = (len(spellings), spellings, len(group))
    got = {r.normal_status: (r.n_spellings, r.spellings, r.n_rows)
           for r in quality.status_variants(spark, folder).collect()}
    assert got == expected


unit_values = st.one_of(st.none(), st.just(float("nan")),
                        st.sampled_from([-1.0, 0.0, 1.0, 2.5, 7.0]))
target_rows = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 1), unit_values,
                                 st.integers(0, 3)), min_size=1, max_size=25)


def _normal_shop(name: str) -> str:
    import re
    text = re.sub(r"^\s*!", "", name)
    text = re.sub(r"\s+", " ", text).strip(" ")
    return text.lower()


def _loaded(feed: pd.DataFrame, key: str, name: str, max_len: int) -> pd.DataFrame:
    valid = feed[feed[name].notna() & (feed[name].str.len() <= max_len)]
    return valid.groupby(key, sort=False).head(1)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_shop_name_variants_brute_force(spark, data_dir, folder_name):
    folder = os.path.join(data_dir, folder_name)
    shops = _loaded(pd.read_parquet(os.path.join(folder, "shop_feed.parquet")),
                    "shop_id", "shop_name", 200)
    expected = {}
    for norm, group in shops.groupby(shops.shop_name.map(_normal_shop)):
        names = sorted(set(group.shop_name))
        if len(group) >= 2 and len(names) >= 2:
            expected[norm] = (len(group), sorted(group.shop_id), names)
    got = {r.normal_name: (r.n_shops, r.shop_ids, r.names)
           for r in catalog.shop_name_variants(spark, folder).collect()}
    assert got == expected


feed_rows = st.lists(st.tuples(st.integers(0, 4),
                               st.one_of(st.none(), st.sampled_from(["a", "b", "", "x" * 201]))),
                     min_size=1, max_size=30)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=feed_rows)
def test_loaded_shops_first_valid_row_in_file_order(spark, rows):
    from shelfcast.operators.catalog import loaded_shops
    from tests.builders import positioned
    feed = positioned(spark, "shop_feed", [(name, key) for key, name in rows])
    got = {r.shop_id: r.shop_name for r in loaded_shops(feed).collect()}
    expected = {}
    for key, name in rows:
        if key not in expected and name is not None and len(name) <= 200:
            expected[key] = name
    assert got == expected
