"""Plain-Python statements of the label and classification rules, for checking the Spark jobs.

They load whole tables into pandas and loop over rows, which is fine for test-sized data.
"""

from __future__ import annotations

import ast
import json
import re

import pandas as pd

VOTERS = ["Ardent", "Bit.Guard", "Kestrel", "Norvale ThreatScope", "Cobalt Verdict",
          "Xenon Verdict Cloud", "Wavelet Scope", "peakmount.io", "Rootline", "kestrel"]


def norm_host(h):
    if h is None or (isinstance(h, float) and pd.isna(h)):
        return None
    h = h.strip().lower()
    h = re.sub(r":[0-9]+$", "", h)
    h = re.sub(r"\.+$", "", h)
    return h or None


def host_from_url(u):
    if u is None:
        return None
    u = re.sub(r"^(?i:https?://)", "", u)
    u = re.split(r"[/?#]", u, maxsplit=1)[0]
    return norm_host(u)


def parse_dict(text):
    if text is None or not isinstance(text, str) or not text.strip():
        return None
    try:
        v = ast.literal_eval(text)
    except Exception:
        try:
            v = json.loads(text)
        except Exception:
            return None
    return v if isinstance(v, dict) else None


def codes_of(text):
    d = parse_dict(text)
    if not d:
        return []
    cat = d.get("category")
    if not isinstance(cat, dict):
        return []
    codes = cat.get("categories")
    if not isinstance(codes, list):
        return []
    return [int(c) for c in codes]


def latest_rows(df, key, order):
    df = df.sort_values(order, na_position="first")
    return df.groupby(key, dropna=True).tail(1)


def vendor_verdicts(reports):
    r = reports.drop_duplicates(["row_index", "src_file", "url", "cats"]).copy()
    r["host"] = r["url"].map(host_from_url)
    r = r[r["host"].notna()]
    out = []
    for _, row in latest_rows(r, "host", ["src_file", "row_index"]).iterrows():
        d = parse_dict(row["cats"])
        if not d:
            out.append((row["host"], None, None))
        else:
            out.extend((row["host"], k, v) for k, v in d.items())
    return out


def decode(responses, codes):
    r = responses.copy()
    r["host"] = r["url"].map(host_from_url)
    r = r[r["host"].notna()]
    r["_cat"] = r["category"].fillna("")
    r["_has"] = r["category"].notna()
    last = latest_rows(r, "host", ["fetched_at", "_has", "_cat"])
    names = dict(zip(codes["id"], codes["name"]))
    out = {}
    for _, row in last.iterrows():
        c = codes_of(row["category"])
        out[row["host"]] = (names.get(c[0]) if len(c) > 0 else None, names.get(c[1]) if len(c) > 1 else None)
    return out


def merged(model_labels, responses, codes, reports):
    m = model_labels.copy()
    m["host"] = m["url"].map(host_from_url)
    m = m[m["host"].notna()][["host", "cats_base", "cats_gpt"]].drop_duplicates()
    counts = m.groupby("host").size()
    keep = m[m["host"].map(counts) == 1]
    dec = decode(responses, codes)
    votes = {}
    for h, v, lab in vendor_verdicts(reports):
        votes.setdefault(h, {})
        if v is not None:
            votes[h][v] = lab
    rows = {}
    for _, row in keep.iterrows():
        h = row["host"]
        a1, a2 = dec.get(h, (None, None))
        rows[h] = dict(cats_base=row["cats_base"], cats_gpt=row["cats_gpt"], alpha_1=a1, alpha_2=a2,
                       votes=votes.get(h, {}))
    return rows


def consensus(rows):
    out = {}
    for h, r in rows.items():
        ballots = [(i, r["votes"].get(v)) for i, v in enumerate(VOTERS)]
        ballots = [(i, lab) for i, lab in ballots if lab is not None and lab != "uncategorized"]
        if not ballots:
            out[h] = (r["cats_gpt"], "model", 0)
            continue
        best = None
        for i, lab in ballots:
            n = sum(1 for _, x in ballots if x == lab)
            first = min(j for j, x in ballots if x == lab)
            key = (n, -first)
            if best is None or key > best[0]:
                best = (key, lab)
        out[h] = (best[1], "vote", best[0][0])
    return out


def rules(cons):
    out = []
    for h, (cat, _, _) in cons.items():
        if cat is None:
            continue
        exact = bool(re.fullmatch(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", h)) or "." not in h
        out.append((h, h if exact else ".".join(h.split(".")[-2:]), exact, cat))
    return out


def _label_ok(label):
    """Letters of any script, decimal digits, '_' or '-'; at least one character."""
    return bool(label) and all(ch.isalpha() or ch.isdecimal() or ch in "_-" for ch in label)


def classify(host, rule_list):
    if host is None:
        return "other"
    cats = []
    for _, dom, exact, cat in rule_list:
        if host == dom:
            cats.append(cat)
        elif not exact and host.endswith("." + dom):
            prefix = host[: -len(dom) - 1]
            if prefix and all(_label_ok(lab) for lab in prefix.split(".")):
                cats.append(cat)
    return min(cats) if cats else "other"
