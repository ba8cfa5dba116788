"""A small pandas restatement of the jobs, for brute-force comparison.

It works on whole tables in one process, so it is only for the small test
folders.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd

TOKENS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None", "<NA>",
          "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN"}
SOURCE = ["source_file", "source_line"]
NUMBER = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0b\f\r]*$")
KEY = ["id_local", "ref_licencia", "rotulo"]


def read(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def text_columns(df: pd.DataFrame) -> list[str]:
    return [c for c in df.columns if df[c].dtype == object and c not in SOURCE
            and df[c].map(lambda v: v is None or isinstance(v, str)).all()]


def tokens(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in text_columns(df):
        df[c] = df[c].map(lambda v: None if v is None or v in TOKENS else v)
    return df


def prune(df: pd.DataFrame) -> pd.DataFrame:
    n = len(df)
    keep = [c for c in df.columns if c in SOURCE or df[c].notna().sum() * 2 >= n]
    return df[keep]


def lenient(v):
    if v is None:
        return None
    t = v.replace(",", ".")
    return float(t.strip(" \t\n\x0b\f\r")) if NUMBER.match(t) else None


def postal(v, signed=True):
    if v is None:
        return None
    t = v.strip()
    return int(t) if re.fullmatch(r"[+-]?\d+" if signed else r"\d+", t) else None


def day_first(v):
    if v is None:
        return None
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", v)
    if not m:
        raise ValueError(v)
    return pd.Timestamp(int(m.group(3)), int(m.group(2)), int(m.group(1))).date()


def clean(v):
    v = "nan" if v is None else v
    return re.sub(r"\s+", " ", v.lower()).strip(" ")


def coords(df):
    for c in ("coordenada_x_local", "coordenada_y_local"):
        if c in df.columns:
            df[c] = df[c].map(lenient)
    return df


def terraces_normalised(folder):
    t = prune(tokens(read(folder, "terrazas").query("source_file == 'Terrazas_202104.csv'")))
    t = coords(t.copy())
    if "Cod_Postal" in t.columns:
        t["Cod_Postal"] = t["Cod_Postal"].map(lambda v: postal(v, signed=False))
    t["Superficie_ES"] = t["Superficie_ES"].map(lenient)
    t["Superficie_TO"] = t["Superficie_ES"] * 2
    t["ratio_superficie_id"] = [None if (a is None or np.isnan(a) or i == 0) else a / i
                                for a, i in zip(t["Superficie_TO"], t["id_terraza"])]
    return t[[c for c in t.columns if c not in SOURCE] + SOURCE]


def licences_deduplicated(folder, file="Licencias_Locales_202104.csv"):
    lic = prune(tokens(read(folder, "licencias").query("source_file == @file")))
    lic = coords(lic.copy())
    lic["Fecha_Dec_Lic"] = lic["Fecha_Dec_Lic"].map(day_first)
    lic = lic.sort_values("source_line")
    return lic.drop_duplicates(subset=KEY, keep="first")


def integrated(folder):
    t = terraces_normalised(folder).drop(columns=SOURCE)
    k = licences_deduplicated(folder).drop(columns=SOURCE)
    # Null keys match each other: merge on a filled key.
    t = t.assign(_k=t["id_local"].fillna(-(2**62)))
    k = k.assign(_k=k["id_local"].fillna(-(2**62)))
    m = t.merge(k.drop(columns=["id_local"]), on="_k", suffixes=("_x", "_y")).drop(columns=["_k"])
    for c in text_columns(m):
        m[c] = m[c].map(clean)
    return m


def catalogue_cleaning(folder):
    b = prune(read(folder, "books"))
    pc = b["pageCount"]
    usable = pc[(pc != 0) & pc.notna()]
    mean = int(usable.mean()) if len(usable) else None
    b = b.copy()
    b["pageCount"] = [mean if v == 0 else v for v in pc]
    b = b.sort_values(["source_file", "source_line"])
    b["_id"] = range(1, len(b) + 1)
    for c in b.columns:
        if c in SOURCE or c in ("_id", "pageCount"):
            continue
        b[c] = b[c].map(lambda v: clean(None if v is None else (
            v if isinstance(v, str) else json.dumps(_plain(v), ensure_ascii=False, separators=(",", ":")))))
    return b.drop(columns=SOURCE)


def _plain(v):
    if isinstance(v, np.ndarray):
        return [_plain(x) for x in v]
    if isinstance(v, dict):
        return {k: _plain(x) for k, x in v.items()}
    return v


def log_scale(v):
    if v is None or (isinstance(v, float) and np.isnan(v)) or v in (0, -1) or v < -1:
        return None
    return float(np.log1p(v))
