"""Past their size bounds, dimension lookups fall back to shuffled joins with the same results."""

import os

from pulseboard.operators import by_app, dims, routing, views
from pulseboard.sources import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_equal_past_the_bounds(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "odd")
    events, taxonomy, errors, subs = (
        tables.load(spark, data_dir, n) for n in ("event_log", "event_taxonomy", "error_types", "subscriptions")
    )
    jobs = {
        "categorize": lambda: views.categorize(events, taxonomy, errors),
        "category_breakdown": lambda: views.category_breakdown(events, taxonomy, errors),
        "error_counts": lambda: views.error_counts(events, errors),
        "error_counts_by_app": lambda: by_app.error_counts_by_app(events, errors),
        "event_details": lambda: views.event_details(events),
        "event_properties": lambda: views.event_properties(events),
        "route_events": lambda: routing.route_events(events, subs),
    }
    within = {name: _rows(job()) for name, job in jobs.items()}
    monkeypatch.setattr(dims, "MAX_ERROR_TYPES", 1)
    monkeypatch.setattr(dims, "MAX_TAXONOMY_ROWS", 1)
    monkeypatch.setattr(dims, "MAX_SUBSCRIPTIONS", 1)
    monkeypatch.setattr(views, "MAX_DISTINCT_LABELS", 1)
    for name, job in jobs.items():
        assert _rows(job()) == within[name], name
