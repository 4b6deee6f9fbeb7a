"""Brute-force Python versions of the feed rules, for comparison with the Spark jobs."""

import re
import xml.etree.ElementTree as ET

WEIGHTS = {"small": 1, "medium": 2, "large": 3, "extralarge": 4}
UTS = re.compile(r"[+-]?[0-9]+")


def brute_records(page_id, listener, xml):
    """(well_formed, [record dicts]) for one file, by the documented rules."""
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return False, []
    out = []
    seen = {}
    for pos, t in enumerate(root.findall("track"), start=1):
        def text(tag):
            e = t.find(tag)
            return "" if e is None or e.text is None else e.text

        def attr(tag, name):
            e = t.find(tag)
            return "" if e is None else e.get(name, "")

        date = t.find("date")
        uts_text = None if date is None else date.get("uts")
        if t.get("nowplaying") == "true":
            kind = "now_playing"
        elif uts_text is None or not UTS.fullmatch(uts_text):
            kind = "rejected"
        else:
            kind = "good"
        best_w, best = 0, ""
        for img in t.findall("image"):
            w = WEIGHTS.get(img.get("size"), 0)
            if w > best_w:
                best_w, best = w, img.text or ""
        rec = dict(page_id=page_id, position=pos, listener=listener, kind=kind, uts_text=uts_text,
                   title=text("name"), mbid=text("mbid"), url=text("url"), artist=text("artist"),
                   artist_mbid=attr("artist", "mbid") or None, album=text("album"),
                   album_mbid=attr("album", "mbid") or None, image_url=best)
        if kind == "good":
            rec["uts"] = int(uts_text)
            key = (rec["uts"], rec["artist"], rec["title"], rec["album"])
            seen[key] = seen.get(key, 0) + 1
            rec["occurrence"] = seen[key]
        out.append(rec)
    return True, out


def good_plays(pages):
    """(listener, uts, artist, title, album, occurrence) of every good record, with file order."""
    out = []
    for p in pages:
        ok, recs = brute_records(p.page_id, p.listener, p.xml)
        for r in recs:
            if r["kind"] == "good":
                out.append(((p.listener, r["uts"], r["artist"], r["title"], r["album"], r["occurrence"]),
                            (p.landed_at, p.page_id, r["position"])))
    return out


def rejects_once_per_text(pages):
    """Rejected records per listener, counting identical files (same listener and text) once."""
    seen = set()
    counts = {}
    for p in sorted(pages, key=lambda p: (p.landed_at, p.page_id)):
        if (p.listener, p.xml) in seen:
            continue
        seen.add((p.listener, p.xml))
        ok, recs = brute_records(p.page_id, p.listener, p.xml)
        counts[p.listener] = counts.get(p.listener, 0) + sum(1 for r in recs if r["kind"] == "rejected")
    return counts
