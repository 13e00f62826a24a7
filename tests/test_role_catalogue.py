"""The stored catalogue of column roles: what a run judges, and that it equals judging afresh."""

from __future__ import annotations

import os

from billwise.plans import catalog
from billwise.plans.role_catalogue import RoleCatalogue, column_role_catalogue
from billwise.sources.feeds import Feed

LINES = "file_name string, line_no long, key string, mark string"
RECORDS = ("family string, file_name string, line_no long, column_names array<string>, "
           "fields array<string>")


def made_up_lines(name: str, count: int, mark: str = "Y") -> list:
    return [(name, i, f"C{10000 + i}", mark) for i in range(2, count + 2)]


def test_only_new_and_changed_files_are_judged(spark, scratch):
    records = spark.createDataFrame(
        [("invoices", "x.csv", i, ["doc", "total"], [f"INV-000000{i}", "1"]) for i in range(5)],
        RECORDS)

    def run(rows: list, records=records) -> tuple[int, dict]:
        # Every run starts anew, as a scheduled job does.
        catalogue = RoleCatalogue(spark, scratch)
        feed = Feed("feed", spark.createDataFrame(rows, LINES))
        judged = catalogue.refresh([feed], [], records)
        return judged, {(r.file_name, r.column_name): (r.role, r.by_header, r.passed)
                        for r in catalogue.roles().collect()}

    a, b = made_up_lines("a.csv", 4), made_up_lines("b.csv", 3)
    judged, roles = run(a + b)
    landing = {("x.csv", "doc"): ("invoice_id", False, True),
               ("x.csv", "total"): ("total", True, None)}
    exports = {(f, c): (r, False, True) for f in ("a.csv", "b.csv")
               for c, r in (("key", "client_id"), ("mark", "status"))}
    assert judged == 3 and roles == landing | exports
    assert run(b[::-1] + a + a) == (0, roles)
    changed = made_up_lines("b.csv", 3, "?")
    judged, roles = run(a + changed)
    assert judged == 1 and roles == landing | exports | {("b.csv", "mark"): (None, False, None)}
    judged, roles = run(changed, records.limit(0))
    assert judged == 0 and {f for f, _ in roles} == {"b.csv"}


def test_catalogue_agrees_with_the_roles_of_the_exports(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    exports = set(map(tuple, catalog.infer_client_roles(spark, root).union(
        catalog.infer_invoice_roles(spark, root)).collect()))
    stored = list(map(tuple, column_role_catalogue(spark, root).collect()))
    assert exports <= set(stored) and len(stored) == len({r[:2] for r in stored})
    assert len(stored) > len(exports)
