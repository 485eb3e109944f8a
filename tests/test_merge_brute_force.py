"""The flagship merge against a brute-force pandas version over the smallest sample tables."""

import os
import re
import unicodedata

import pandas as pd
import pyarrow.parquet as pq

from tidemark import presets
from tidemark.plans import jobs

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def strip(text):
    return None if text is None else re.sub(r"^\s+|\s+$", "", text)


def number(text):
    t = strip(text)
    return float(t) if t is not None and NUMBER.match(t) else None


def padded(text):
    v = number(text)
    return None if v is None else f"{int(v):05d}"


def period(label):
    flat = re.sub(r"[ /:,?().\-]+", "_", label.lower())
    parts = flat.split("_")
    return strip(parts[0]), strip(parts[1] if len(parts) > 1 else "")


def long_table(rows, sheet):
    out = []
    part = rows[rows.sheet == sheet]
    headers = {r.file_path: list(r.cells) for r in part[part.row_idx == 0].itertuples()}
    for r in part[part.row_idx > 0].itertuples():
        cells = list(r.cells)
        get = lambda i: cells[i] if i < len(cells) else None
        if number(get(0)) is None or number(get(5)) is None:
            continue
        ids = (
            padded(get(0)), get(1) if get(1) is not None else "", get(2), get(3), get(4), padded(get(5)), get(6),
            presets.MODE_LABELS.get(get(7), presets.UNKNOWN), get(8), presets.TOS_LABELS.get(get(9), presets.UNKNOWN),
        )
        for i, label in enumerate(headers[r.file_path][10:], start=10):
            month, year = period(label)
            out.append(ids + (month, year, number(get(i))))
    return pd.DataFrame(out, columns=list(presets.KEY_COLUMNS) + [sheet])


def test_merge_matches_pandas(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = pq.read_table(os.path.join(data_dir, "sheet_rows.parquet")).to_pandas()
    keys = list(presets.KEY_COLUMNS)
    want = long_table(rows, presets.SHEETS[0])
    for s in presets.SHEETS[1:]:
        # pandas matches a missing key with a missing key, as the merge must.
        want = want.merge(long_table(rows, s), on=keys, how="left")
    got = jobs.merge_measures(spark, data_dir).toPandas()
    assert list(got.columns) == list(want.columns)

    def canon(df):
        df = df.astype(object).where(df.notna(), None)
        return sorted(map(repr, df.itertuples(index=False, name=None)))

    assert len(got) == len(want)
    assert canon(got) == canon(want)


def merged_pandas(data_root):
    rows = pq.read_table(os.path.join(data_root, "sf0.001", "sheet_rows.parquet")).to_pandas()
    keys = list(presets.KEY_COLUMNS)
    merged = long_table(rows, presets.SHEETS[0])
    for s in presets.SHEETS[1:]:
        merged = merged.merge(long_table(rows, s), on=keys, how="left")
    merged["year"] = merged["year"].astype(int)
    merged["month"] = merged["month"].astype(int)
    return merged


def test_rolling_12_month_and_top_agencies_match_pandas(spark, data_root):
    merged = merged_pandas(data_root)
    svc = ["ntd_id", "mode", "tos", "3_mode"]
    per_month = (
        merged.groupby(svc + ["year", "month"], dropna=False)["UPT"].sum(min_count=1).reset_index()
    )
    per_month["t"] = per_month["year"] * 12 + per_month["month"]
    want = {}
    for key, g in per_month.groupby(svc, dropna=False):
        by_t = dict(zip(g["t"], g["UPT"]))
        for t, y, m in zip(g["t"], g["year"], g["month"]):
            window = [by_t[s] for s in range(t - 11, t + 1) if s in by_t and pd.notna(by_t[s])]
            k = tuple(None if pd.isna(v) else v for v in key) + (int(y), int(m))
            want[k] = (sum(window) if window else None, len(window))
    got = {
        (r.ntd_id, r.mode, r.tos, r["3_mode"], r.year, r.month): (r.upt_12m, r.months_in_window)
        for r in jobs.rolling_12_month_upt(spark, os.path.join(data_root, "sf0.001")).collect()
    }
    assert set(got) == set(want)
    for k, (v, n) in want.items():
        assert got[k][1] == n
        assert (got[k][0] is None and v is None) or abs(got[k][0] - v) <= 1e-6 * max(1.0, abs(v))

    yearly = merged.groupby(["year", "ntd_id"])["UPT"].sum(min_count=1).dropna().reset_index()
    top = []
    for year, g in yearly.groupby("year"):
        g = g.sort_values(["UPT", "ntd_id"], ascending=[False, True]).head(10)
        top += [(int(year), rank, n, u) for rank, (n, u) in enumerate(zip(g["ntd_id"], g["UPT"]), start=1)]
    got_top = sorted(
        (r.year, r.rank, r.ntd_id, r.upt) for r in jobs.top_agencies_by_upt(spark, os.path.join(data_root, "sf0.001")).collect()
    )
    assert [t[:3] for t in got_top] == [t[:3] for t in sorted(top)]
