import random
from datetime import datetime, timedelta

from keelwatch.llm.url_filters import classify_captures, build_validity_intervals
from tests.llm.support import make_df, with_conflicting_columns
from tests.support import index_by_key, records

LIST_ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"


def day(offset):
    return None if offset is None else datetime(2024, 3, 20) + timedelta(offset)


def entries(spark, rows):
    return make_df(
        spark, [(*row[:3], day(row[3]), day(row[4])) for row in rows], LIST_ENTRY_SCHEMA
    )


def make_captures(spark, rows):
    return with_conflicting_columns(
        make_df(
            spark,
            [(i, url, day(fetched_at)) for i, (url, fetched_at) in enumerate(rows)],
            CAPTURE_SCHEMA,
        )
    )


def collect_verdicts(classified_df):
    return [
        row["verdict"]
        for _, row in sorted(index_by_key(classified_df, "page_id").items())
    ]


def verdict_by_replay(changelog, host, path, fetched_at):
    """Replay the changelog in order up to ``fetched_at`` and return the verdict for the host and path."""
    state = {}
    for list_name, pattern, action, listed_at, expires_at in sorted(
        changelog, key=lambda e: (e[3], "rab".index(e[2][0]), e[4] or 999)
    ):
        if listed_at <= fetched_at:
            state[list_name, pattern] = (
                action if expires_at is None or fetched_at < expires_at else "remove"
            )
    matches = []
    for (_, pattern), action in state.items():
        domain, _, prefix = f"{pattern}/".partition("/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"/{prefix}")
        ):
            matches.append((domain.count("."), prefix.count("/"), action))
    return f"{max(matches)[-1]}ed" if matches else "unlisted"


def test_builds_half_open_intervals_from_entries(spark):
    changelog = [
        ("l", "A.example.", "block", 1, None),
        ("l", "https://a.example/", "remove", 3, None),
        ("l", "a.example", "allow", 5, 7),
        ("l", "a.example", "block", 9, 20),
        ("l", "a.example", "block", 12, 13),
        ("l", "a.example", "block", 12, None),
        ("l", "a.example", "allow", 12, None),
        (None, "a.example//x/", "block", 2, None),
        (None, "b.example", "block", 2, 2),
        *[
            ("l", None, "block", 1, None),
            ("l", "a.example", "ban", 2, None),
            ("l", "a.example", "block", None, None),
        ],
    ]
    actual = records(
        build_validity_intervals(entries(spark, changelog)).orderBy(
            "pattern", "valid_from"
        )
    )
    assert [tuple(row.values()) for row in actual] == [
        ("a.example", "l", "block", day(1), day(3)),
        ("a.example", "l", "allow", day(5), day(7)),
        ("a.example", "l", "block", day(9), day(12)),
        ("a.example", "l", "block", day(12), None),
        ("a.example/x", None, "block", day(2), None),
    ]


def test_verdicts_match_changelog_replay(spark, assert_native):
    rng = random.Random(0)
    hosts = ["a.example", "w.a.example", "x.w.a.example", "ba.example"]
    paths = ["", "/p", "/p/q", "/pq"]
    changelog = [
        (
            rng.choice(["one", None]),
            rng.choice(hosts[:3]) + rng.choice(paths[:3]),
            action,
            listed_at,
            expires_at,
        )
        for action in ["block", "allow", "remove"] * 50
        for listed_at in [rng.randrange(30)]
        for expires_at in [rng.choice([None, listed_at + 1, listed_at + 4])]
    ]
    fetches = [
        (rng.choice(hosts), rng.choice([*paths, "/p/q/r"]), rng.randrange(-1, 35))
        for _ in range(1500)
    ]
    classified_df = classify_captures(
        make_captures(
            spark, [(f"http://{h}{p}", fetched_at) for h, p, fetched_at in fetches]
        ),
        entries(spark, changelog),
    )
    assert_native(classified_df)
    assert collect_verdicts(classified_df) == [
        verdict_by_replay(changelog, *fetch) for fetch in fetches
    ]


def test_normalizes_urls_and_handles_edge_case_rows(spark):
    cases = {
        " HTTPS://user:word@WWW.Bad.Example.:8080/x?y=1 ": "blocked",
        "bad.example": "blocked",
        "//bad.example#top": "blocked",
        "http://bad.example\\@good.example/": "blocked",
        "http://" + "a." * 50_000 + "bad.example/" + " b/" * 50_000: "blocked",
        "http://[2001:db8::1]:80/": "blocked",
        "http://good.example//Private/a b?c": "blocked",
        "http://good.example/private": "unlisted",
        "http://bad.example@good.example/": "unlisted",
        "http://good.example/?next=http://bad.example/": "unlisted",
        "http://notbad.example/": "unlisted",
        "http:///path": "no_host",
        "no url" + " " * 100_000 + "at all": "no_host",
        "": "no_host",
        None: "no_host",
    }
    patterns = ["bad.example", "[2001:DB8::1]", "good.example/Private"]
    blocklist_df = entries(
        spark, [("l", pattern, "block", 0, None) for pattern in patterns]
    )
    captures_df = make_captures(
        spark, [*((url, 0) for url in cases), ("bad.example", None)]
    )
    classified_df = classify_captures(captures_df, blocklist_df)
    assert collect_verdicts(classified_df) == [*cases.values(), "undated"]
    assert classified_df.columns == [*captures_df.columns, "verdict", "rule", "kept"]
    assert (
        classify_captures(captures_df.unionByName(captures_df), blocklist_df)
        .where("not kept")
        .count()
        == 14
    )


def test_handles_empty_tables(spark):
    assert collect_verdicts(
        classify_captures(make_captures(spark, [("a.example", 0)]), entries(spark, []))
    ) == ["unlisted"]
    assert (
        classify_captures(
            make_captures(spark, []),
            entries(spark, [("l", "a.example", "block", 0, None)]),
        ).count()
        == 0
    )
