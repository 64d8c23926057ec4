"""Clash renaming of user emails and phones, checked against a plain
one-value-at-a-time renaming of the same people in load order.

The plain version keeps every number in a Python dict and settles second
order clashes (a generated value that is already taken) the same way the
jobs promise: kept and target values win, a generated value that clashes
moves to the next number above the highest one its original value uses,
earlier holders first.
"""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from schemashift.operators import keys
from schemashift.plans import jobs
from schemashift.plans.reference_sql import LOAD_ORDER_SQL, MIGRATE_DRY_RUN_SQL, UNIFY_PEOPLE_SQL, blank
from tests.reference import duck


def tag_email(value: str, n: int, user_type: str) -> str:
    tag = f"+{user_type.lower()}{n}"
    at = value.rfind("@")
    return value + tag if at < 0 else value[:at] + tag + value[at:]


def suffix(value: str, n: int, user_type: str) -> str:
    return f"{value}{n}"


def rename(rows, held, render) -> dict:
    """rows: (rank, type, value). Returns rank -> final value (None stays None)."""
    held = set(held)
    info = {rank: (user_type, value) for rank, user_type, value in rows}
    number: dict[int, int] = {}
    seen: dict[str, int] = defaultdict(int)
    for rank, _, value in sorted(rows):
        if value is None:
            continue
        number[rank] = seen[value] + (1 if value in held else 0)
        seen[value] += 1
    while True:
        final = {r: info[r][1] if k == 0 else render(info[r][1], k, info[r][0]) for r, k in number.items()}
        taken = held | {final[r] for r, k in number.items() if k == 0}
        used: set[str] = set()
        moved = []
        for r in sorted(r for r, k in number.items() if k > 0):
            if final[r] in taken or final[r] in used:
                moved.append(r)
            used.add(final[r])
        if not moved:
            return {rank: final.get(rank) for rank in info}
        top: dict[str, int] = defaultdict(int)
        for r, k in number.items():
            top[info[r][1]] = max(top[info[r][1]], k)
        for r in moved:
            value = info[r][1]
            top[value] += 1
            number[r] = top[value]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def people(folder):
    con = duck(folder)
    unified = con.execute(
        f"SELECT u.type, u.source_id, u.email, u.phone_number, CASE WHEN NOT {blank('u.email')} THEN u.email END, o.load_rank "
        f"FROM ({UNIFY_PEOPLE_SQL}) u JOIN ({LOAD_ORDER_SQL}) o USING (type, source_id)"
    ).fetchall()
    held_emails = [r[0] for r in con.execute("SELECT email FROM target_users WHERE email IS NOT NULL").fetchall()]
    held_phones = [r[0] for r in con.execute("SELECT phone_number FROM target_users WHERE phone_number IS NOT NULL").fetchall()]
    return unified, held_emails, held_phones


def test_uniquify_email_matches_plain_renaming(spark, folder, people):
    unified, held_emails, _ = people
    want_final = rename([(r[5], r[0], r[4]) for r in unified], held_emails, tag_email)
    want = sorted((r[0], r[1], r[2], want_final[r[5]]) for r in unified)
    got = sorted(tuple(r) for r in jobs.uniquify_email(spark, folder).collect())
    assert got == want


def test_uniquify_phone_matches_plain_renaming(spark, folder, people):
    unified, _, held_phones = people
    want_final = rename([(r[5], r[0], r[3]) for r in unified], held_phones, suffix)
    want = sorted((r[0], r[1], r[3], want_final[r[5]]) for r in unified)
    got = sorted(tuple(r) for r in jobs.uniquify_phone(spark, folder).collect())
    assert got == want


def test_collision_stats_counts_distinct_clashed_values(spark, folder, people):
    unified, held_emails, held_phones = people
    emails = rename([(r[5], r[0], r[4]) for r in unified], held_emails, tag_email)
    phones = rename([(r[5], r[0], r[3]) for r in unified], held_phones, suffix)
    email_clashes = {r[4] for r in unified if r[4] is not None and emails[r[5]] != r[4]}
    phone_clashes = {r[3] for r in unified if r[3] is not None and phones[r[5]] != r[3]}
    got = jobs.collision_stats(spark, folder).collect()
    assert [tuple(r) for r in got] == [(len(unified), len(email_clashes), len(phone_clashes))]


def test_migrate_people_reports_the_final_contacts(spark, folder, people):
    unified, held_emails, held_phones = people
    emails = rename([(r[5], r[0], r[4]) for r in unified], held_emails, tag_email)
    phones = rename([(r[5], r[0], r[3]) for r in unified], held_phones, suffix)
    final = {(r[0].lower(), r[1]): (emails[r[5]], phones[r[5]]) for r in unified}
    outcomes = duck(folder).execute(f"SELECT entity, source_id, status FROM ({MIGRATE_DRY_RUN_SQL}) WHERE entity <> 'school'").fetchall()
    want = sorted(
        (entity, source_id, status, *(final[(entity, source_id)] if status == "migrated" else (None, None)))
        for entity, source_id, status in outcomes
    )
    got = sorted(tuple(r) for r in jobs.migrate_people(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("seed", [3, 17, 2024])
def test_uniquify_random_second_order_clashes(spark, seed):
    # Made-up phone-like values chosen so that generated values ("55" + "1")
    # often collide with values people really hold ("551").
    rng = random.Random(seed)
    pool = ["5", "55", "551", "552", "5511", "5512", "55121", "1", "11", "12", None]
    rows = [(rank, rng.choice(["TEACHER", "PARENT"]), rng.choice(pool)) for rank in rng.sample(range(1, 5000), 400)]
    held = rng.sample([p for p in pool if p is not None], 3)
    want = rename(rows, held, suffix)
    df = spark.createDataFrame(rows, "rank long, type string, v string").repartition(5)
    h = spark.createDataFrame([(x,) for x in held], "value string")
    got = {r["rank"]: r["final"] for r in keys.uniquify(df, "v", "rank", h, "value", keys.counter_suffix, "final").collect()}
    assert got == want
    finals = [v for v in got.values() if v is not None]
    assert len(finals) == len(set(finals)) and not set(finals) & set(held)
