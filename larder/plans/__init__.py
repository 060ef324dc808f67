"""The analytics jobs, grouped by subject.

- ``orders``      urgent-order summaries and spend breakdowns over order lines
- ``places``      place lookups, nearest suppliers, coverage and watched places
- ``tastes``      survey answers, tag rankings, preference pivots, recipe tags
- ``clickstream`` web sessions, payload parsing and recipe-view metrics
- ``menus``       recipe suggestions from tastes and tags
- ``searches``    what visitors search for and find
- ``ranges``      session figures for any range of days
- ``quality``     table profiles and quarantines of unusable rows

Beside each job module lie ``.sql`` files: the same question written as plain SQL over
tables registered under their stored names, used by the tests as an independent check.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(package: str, name: str) -> str:
    """The SQL text ``<name>.sql`` stored beside the jobs of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
