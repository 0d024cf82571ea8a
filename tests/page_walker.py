"""A plain-Python reading of the stored pages, used to check the Spark parser.

It walks each page with the standard library's ``html.parser`` and applies the
harvest rules row by row; the tests compare its output with the Spark jobs.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")
INTEGER = re.compile(r"[+-]?[0-9]+")


def path_of(url: str) -> str:
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", url or "")
    return m.group(1) if m else ""


def kind_of(url: str):
    path = path_of(url)
    if path == "/top":
        return "listing", 1, None
    m = re.fullmatch(r"/top/p/([0-9]+)", path)
    if m:
        return "listing", int(m.group(1)), None
    m = re.fullmatch(r"/app/([0-9]+)", path)
    if m:
        return "game", None, int(m.group(1))
    return None, None, None


class _Listing(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.anchor = None
        self.anchors = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table" and (self.depth or a.get("id") == "top-games"):
            self.depth += 1
        elif tag == "a" and self.depth:
            self.anchor = [a.get("href") or "", []]

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
        elif tag == "a" and self.anchor is not None:
            self.anchors.append((self.anchor[0], "".join(self.anchor[1])))
            self.anchor = None

    def handle_data(self, data):
        if self.anchor is not None:
            self.anchor[1].append(data)


class _History(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.row_no = -1
        self.row = None
        self.cell = None
        self.rows = []

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table" and (self.depth or "common-table" in (a.get("class") or "").split()):
            self.depth += 1
        elif tag == "tr" and self.depth:
            self.row_no += 1
            self.row = (self.row_no, [])
        elif tag == "td" and self.row is not None:
            self.cell = []

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
        elif tag == "td" and self.cell is not None:
            self.row[1].append("".join(f.strip() for f in self.cell).replace(",", ""))
            self.cell = None
        elif tag == "tr" and self.row is not None:
            self.rows.append(self.row)
            self.row = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def listing_anchors(html: str):
    p = _Listing()
    p.feed(html)
    out = []
    for href, text in (x for x in p.anchors if x[0].startswith("/app/")):
        seg = href.split("/")[-1]
        clean = text.strip()
        out.append((href, clean, int(seg) if re.fullmatch(r"[0-9]+", seg) else None))
    return out


def history_rows(html: str):
    p = _History()
    p.feed(html)
    out = []
    for row_no, cells in p.rows:
        if row_no == 0 or len(cells) < 5:
            continue
        a, k = cells[1], cells[4]
        avg = 0.0 if a in ("", "-") else (float(a) if DECIMAL.fullmatch(a) else None)
        peak = 0 if k in ("", "-") else (int(k) if INTEGER.fullmatch(k) else None)
        reason = "bad_average" if avg is None else ("bad_peak" if peak is None else None)
        out.append((row_no, cells, avg, peak, reason))
    return out


def harvest(pages, runs):
    """All harvest outputs from lists of page and run tuples."""
    limits = {r["run_id"]: r["game_limit"] for r in runs}
    links, rows, rejects, failed = [], [], [], []
    good_games, counts = set(), Counter()
    for pg in pages:
        ok = pg["status"] == 200 and pg["html"] is not None
        kind, page_no, appid = kind_of(pg["url"])
        if not ok:
            failed.append((pg["page_id"], pg["run_id"], pg["url"], pg["status"], pg["fetched_at"]))
            continue
        counts[pg["run_id"], kind] += 1
        if kind == "listing":
            for rank, (href, text, aid) in enumerate(listing_anchors(pg["html"]), start=1):
                if aid is None:
                    rejects.append((pg["page_id"], "listing_link", rank, "bad_appid", (href, text)))
                else:
                    links.append((pg["page_id"], pg["run_id"], page_no, rank, aid, text or None))
        elif kind == "game":
            good_games.add((pg["run_id"], appid))
            for row_no, cells, avg, peak, reason in history_rows(pg["html"]):
                if reason:
                    rejects.append((pg["page_id"], "history_row", row_no, reason, tuple(cells)))
                    counts[pg["run_id"], "rejected"] += 1
                else:
                    rows.append((pg["page_id"], pg["run_id"], appid, row_no, cells[0], avg, peak, pg["fetched_at"]))
    entries = []
    by_run = {}
    for link in links:
        by_run.setdefault(link[1], []).append(link)
    for run_id, items in by_run.items():
        items.sort(key=lambda x: (x[2], x[0], x[3]))
        limit = limits.get(run_id)
        if limit and limit > 0:
            items = items[:limit]
        entries += [(run_id, x[0], x[3], x[4], x[5]) for x in items]
    out = []
    for run_id, lp, rank, aid, name in entries:
        for page_id, r_run, r_app, row_no, month, avg, peak, fetched in rows:
            if r_run == run_id and r_app == aid:
                out.append((run_id, lp, rank, page_id, row_no, aid, name, month, avg, peak, fetched))
    return {"links": links, "rows": rows, "rejects": rejects, "failed": failed, "entries": entries,
            "harvest": out, "good_games": good_games, "counts": counts}
