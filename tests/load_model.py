"""A plain row-by-row model of the load rules, used to check the Spark loads on small inputs.

It walks the rows in load order and inserts a key only when it is not stored
yet, exactly as the rules are stated, with Python dicts in place of tables.
"""

from __future__ import annotations

import datetime as dt
import re
from itertools import product

from courtline.schemas import MATCH_FIELDS, NULL_TOKENS, TOURNAMENT_FIELDS


def _tok(v):
    return None if v in NULL_TOKENS else v


def _int(v):
    if v is None:
        return None
    if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        raise ValueError(f"not an integer: {v!r}")
    return int(v)


def _date(v):
    if v is None or not re.fullmatch(r"[0-9]{8}", v):
        return None
    try:
        return dt.date(int(v[:4]), int(v[4:6]), int(v[6:]))
    except ValueError:
        return None


def full_load(rows, players, tournaments, matches, tours=("wta", "atp")):
    """Append to the given lists of stored rows (tuples in table column order) and return them."""
    pos = {t: i for i, t in enumerate(tours)}
    chosen = sorted((r for r in rows if r["tour"] in pos), key=lambda r: (pos[r["tour"]], r["source_file"], r["line_no"]))
    chosen = [{k: (_tok(v) if isinstance(v, str) and k not in ("tour", "source_file") else v) for k, v in r.items()}
              for r in chosen]

    candidates = []
    for tour in tours:
        of_tour = [r for r in chosen if r["tour"] == tour]
        for role in ("winner", "loser"):
            candidates += [tuple(r.get(f"{role}_{f}") for f in ("name", "hand", "ht", "ioc")) for r in of_tour]
    stored_keys = {(p[1], p[4]) for p in players}
    next_id = max([p[0] for p in players], default=0)
    for name, hand, ht, ioc in dict.fromkeys(candidates):
        if name is None or ioc is None or (name, ioc) in stored_keys:
            continue
        next_id += 1
        players.append((next_id, name, hand, _int(ht), ioc))
        stored_keys.add((name, ioc))

    stored_t = {t[1] for t in tournaments}
    next_id = max([t[0] for t in tournaments], default=0)
    for tid, name, surface, draw, level, date in dict.fromkeys(
            tuple(r.get(f) for f in TOURNAMENT_FIELDS) for r in chosen):
        if tid is None or name is None or tid in stored_t:
            continue
        next_id += 1
        tournaments.append((next_id, tid, name, surface, _int(draw), level, _date(date), _date(date)))
        stored_t.add(tid)

    stored_m = {(m[1], m[2], m[3]) for m in matches}
    next_id = max([m[0] for m in matches], default=0)
    for row in dict.fromkeys(tuple(r.get(f) for f in MATCH_FIELDS) for r in chosen):
        values = dict(zip(MATCH_FIELDS, row))
        winners = sorted(p[0] for p in players if p[1] == values["winner_name"]) or [None]
        losers = sorted(p[0] for p in players if p[1] == values["loser_name"]) or [None]
        for w, lo in product(winners, losers):
            key = (values["tourney_id"], w, lo)
            if None in key or key in stored_m:
                continue
            next_id += 1
            matches.append((next_id, values["tourney_id"], w, lo, values["winner_entry"], values["loser_entry"],
                            values["winner_name"], values["loser_name"], values["score"]))
            stored_m.add(key)
    return players, tournaments, matches
