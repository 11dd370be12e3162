"""Tests for boilerplate removal based on the fraction of a site's pages that contain a line."""

import pytest

from depotflow.llm import frames
from depotflow.llm.boilerplate import drop_boilerplate
from depotflow.llm.url_filter import url_host
from tests.compare import collect_rows
from tests.llm.corpus import create_df, add_conflicting_columns

PAGES_SCHEMA = "n int, url string, text string"


@pytest.mark.parametrize("broadcast_bytes", [0, frames.MAX_BROADCAST_BYTES])
def test_drops_line_only_on_sites_where_it_exceeds_ratio(
    cluster_like, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", broadcast_bytes)
    cases = [
        ("http://a/1", "menu\nhalf\n\nown\nmenu", "half\n\nown", 5, 2),
        ("http://A/2", " menu\r\nhalf\n", "half\n", 3, 1),
        ("http://a/3", "menu\n\nagain\nagain\nagain", "\nagain\nagain\nagain", 5, 1),
        ("http://a/4", None, None, 0, 0),
        ("http://alone/", "menu", "menu", 1, 0),
        (None, "twin", "", 1, 1),
        (None, "twin", "", 1, 1),
        (None, "", "", 1, 0),
    ]
    pages_df = create_df(
        cluster_like, [(n, *case[:2]) for n, case in enumerate(cases)], PAGES_SCHEMA
    )
    cleaned_df = drop_boilerplate(
        add_conflicting_columns(pages_df, "site", "lines", "n_lines"),
        url_host("url"),
        0.5,
        2,
    )
    assert collect_rows(
        cleaned_df, "n", "text", "n_lines", "n_dropped_lines", "site"
    ) == [(n, *case[2:], "mine") for n, case in enumerate(cases)]


def test_handles_varying_boilerplate_lengths_and_very_long_pages(spark):
    sizes = [*range(1, 19), 50_000]
    rows = [
        (
            size,
            str(size) if size > 1 else None,
            "\n".join([*map(str, range(size)), f"own {page}"]),
        )
        for size in sizes
        for page in range(5)
    ]
    cleaned_df = drop_boilerplate(create_df(spark, rows, PAGES_SCHEMA), "url")
    assert collect_rows(cleaned_df, "n_dropped_lines", "text") == [
        (size, f"own {page}") for size in sizes for page in range(5)
    ]


@pytest.mark.parametrize(("count_copies", "story"), [(True, ""), (False, "story\nend")])
def test_count_copies_controls_whether_duplicate_pages_are_counted(
    cluster_like, count_copies, story
):
    rows = [(0, "a", "menu\nstory\nend")] * 40 + [
        (n, "a", f"menu\nown {n}") for n in range(1, 5)
    ]
    rows += [(5, "a", None), (6, "a", "")] * 2
    cleaned_df = drop_boilerplate(
        create_df(cluster_like, rows, PAGES_SCHEMA), "url", 0.5, 5, count_copies
    )
    unique_rows = [(n, f"own {n}") for n in range(1, 5)]
    blank_rows = [(5, None)] * 2 + [(6, "")] * 2
    assert (
        collect_rows(cleaned_df, "n", "text")
        == [(0, story)] * 40 + unique_rows + blank_rows
    )


@pytest.mark.parametrize("count_copies", [True, False])
def test_applies_ratio_to_small_sites_and_keeps_page_content(spark, count_copies):
    rows, expected = [], []
    for size, num_menu_pages, is_dropped in [
        (10, 1, 0),
        (10, 2, 1),
        (50, 2, 1),
        (150, 2, 0),
        (150, 4, 1),
    ]:
        bodies = (
            [f"own {n}" for n in range(size - 3)]
            + ["story\nend"] * 2
            + [" story\n\nend"]
        )
        pages = [
            "menu\n" * (n < num_menu_pages) + text for n, text in enumerate(bodies)
        ]
        rows += [
            (n, f"{size} {num_menu_pages}", text)
            for n, text in enumerate(pages, len(rows))
        ]
        expected += bodies if is_dropped else pages
    cleaned_df = drop_boilerplate(
        create_df(spark, rows, PAGES_SCHEMA), "url", count_copies=count_copies
    )
    assert collect_rows(cleaned_df, "n", "text") == list(enumerate(expected))


@pytest.mark.parametrize("count_copies", [True, False])
def test_handles_empty_input(spark, count_copies):
    assert drop_boilerplate(
        create_df(spark, [], PAGES_SCHEMA), "url", count_copies=count_copies
    ).isEmpty()
