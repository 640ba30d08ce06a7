"""Small synthetic source tables covering the edge cases that the sources may contain.

All names, addresses, phone numbers and malformed log lines are made up for the tests. Values are drawn
from short lists, so ties, duplicate names and boundary values are common. Nullable columns are often
null, and most tables are skewed, with one hot key holding about a third of the rows.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

NAMES = ["Ana", "ana", " Ana", "Zoë", "Žan", 'Q "x" \\', "", "李", "Ａ", "\U0001f600"]
FIRST_DAY = date(2023, 12, 28)

# Timestamps at window boundaries, day boundaries and daylight saving time transitions.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 2, 9),
    datetime(2024, 2, 12),
    datetime(2024, 2, 15),
    datetime(2024, 2, 26),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 11),
]

VALID_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-02-29 23:59:59",
    1704067200001,
    "1709999999999",
    "0001-01-01 00:00:00",
]
INVALID_TIMESTAMPS = [
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-1-1 1:00:00",
    "2024-01-01T10:00:00",
    0,
    1.7e12,
]
MALFORMED_MESSAGES = [
    None,
    "",
    "null",
    "12",
    "plain text",
    '[{"ACT":"run","TS":1704067200000}]',
    '{"ACT":"run","TS":1704067200000',
    '{"ACT":"run","TS":1704067200000} and more',
    '{"ACT":"run","TS":1704067200000}{}',
    '{"ACT":"run","TS":"2024-01-03 07:15:00"}],"x":[1',
    "{'ACT':'run','TS':1704067200000}",
    '{"ACT":"run","ctx":{"dev":tv},"TS":1704067200000}',
]


class RandomDataGenerator(Random):
    def pick(self, *choices):
        return self.choice(choices)

    def maybe(self, *choices):
        """Return a random choice, or occasionally None."""
        return None if self.random() < 0.12 else self.choice(choices)

    def skewed(self, count: int) -> int:
        """Return a random integer below ``count`` that is 0 about a third of the time."""
        return 0 if self.random() < 1 / 3 else self.randrange(count)

    def moment(self) -> datetime:
        offset = timedelta(
            seconds=150 * self.randint(-4, 4), microseconds=self.pick(0, 0, 0, 1, -1)
        )
        return self.choice(BOUNDARY_TIMESTAMPS) + offset

    def table(self, make_row, count: int, *key: str, copies: int = 0) -> list[dict]:
        """Generate up to ``count`` rows unique on ``key``, plus ``copies`` duplicates skewed to the first row."""
        rows = list(
            {
                tuple(row[name] for name in key): row
                for row in map(make_row, range(count))
            }.values()
        )
        rows += [rows[self.skewed(len(rows))] for _ in range(copies)]
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    return {
        **_generate_career_tables(rng),
        **_generate_basketball_tables(rng),
        **_events(rng),
        **_users(rng),
        **_generate_commerce_tables(rng),
    }


def _generate_career_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    def make_season(_):
        attributes = (
            "height",
            "college",
            "country",
            "draft_year",
            "draft_round",
            "draft_number",
        )
        return {
            "player_name": rng.choice(NAMES)
            + rng.pick("", "", "", f" {rng.randrange(9)}"),
            **{
                name: rng.pick(None, "9", "10", "Undrafted", "é") for name in attributes
            },
            "season": rng.pick(
                1994,
                1995,
                1996,
                1997,
                1999,
                2000,
                2001,
                2002,
                2019,
                2020,
                2021,
                2022,
                2023,
            ),
            "gp": rng.maybe(0, 1, 82),
            "pts": rng.maybe(0.0, 3.3, 10.0, 10.1, 15.0, 20.0, 20.1),
            "reb": rng.maybe(1.5),
            "ast": rng.maybe(0.0, 7.7),
            "loaded_at": rng.pick(
                *[datetime(2022, 12, 31, 23, 59)] * 6, datetime(2023, 1, 1)
            ),
        }

    def make_credit(_):
        actor_index = rng.skewed(150)
        film_index = rng.skewed(400)
        return {
            "actorid": f"{NAMES[actor_index % 10]}{actor_index // 10 or ''}",
            "actor": rng.choice(NAMES),
            "year": rng.maybe(1975, 1979, 1980, 1981, 1982, 1984),
            "film": rng.maybe("Same Title", "long " * 300),
            "votes": rng.maybe(0, 10),
            "rating": rng.maybe(1.0, 6.0, 7.0, 7.1, 8.0, 9.0, 10.0),
            "filmid": f"f{film_index}",
        }

    # Attach a chain of films to the main connected component, and add one isolated film.
    extra_credits = [
        {**make_credit(0), "actorid": f"c{n + offset}", "filmid": f"g{n}"}
        for n in range(4)
        for offset in (0, 1)
    ]
    extra_credits += [
        {**make_credit(0), "actorid": "c0", "filmid": "f0"},
        {**make_credit(0), "actorid": "alone", "filmid": "solo"},
    ]
    return {
        "player_seasons": rng.table(
            make_season, 220, "player_name", "season", copies=150
        ),
        "actor_films": rng.table(make_credit, 900, "actorid", "filmid", copies=200)
        + extra_credits,
    }


def _generate_basketball_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    def make_team(team_id):
        text_fields = {
            name: rng.maybe(*NAMES)
            for name in ("abbreviation", "nickname", "city", "arena")
        }
        return {"team_id": team_id, **text_fields, "yearfounded": rng.maybe(1946)}

    def make_game(game_id):
        return {
            "game_id": game_id,
            "season": rng.maybe(1994, 2001, 2021, 2022),
            "home_team_id": rng.maybe(1, 2),
            "visitor_team_id": rng.maybe(3, 2**62),
            "pts_home": rng.maybe(0, 101),
            "pts_away": rng.maybe(99),
            "home_team_wins": rng.maybe(0, 1),
        }

    def make_box_score(_):
        game_id = rng.skewed(60)
        player_ids = (
            range(-70, 70) if game_id == 0 else range(game_id * 9, game_id * 9 + 12)
        )
        return {
            "game_id": game_id,
            "player_id": rng.pick(*[rng.choice(player_ids)] * 20, 2**62 + 1),
            "player_name": rng.maybe(*NAMES),
            "team_id": rng.maybe(1, 2, 7, 50),
            "team_abbreviation": rng.maybe("AAA", "aaa", "BBB", ""),
            "start_position": rng.maybe("F", "C", "G", "g", ""),
            "pts": rng.maybe(0.0, 0.0, 2.0, 12.0, 30.75),
            "loaded_at": (
                rng.pick(datetime(2021, 5, 1), datetime(2021, 12, 31, 23, 59))
                if game_id % 3 == 1
                else rng.pick(
                    datetime(2021, 5, 1), datetime(2022, 1, 1), datetime(2023, 4, 5, 6)
                )
            ),
        }

    isolated_player_rows = [
        {**make_box_score(0), "game_id": 900 + n, "player_id": 9000 + n // 2}
        for n in range(3)
    ]
    return {
        "teams": rng.table(make_team, 6, "team_id", copies=8),
        "games": rng.table(make_game, 52, "game_id"),
        "game_details": rng.table(
            make_box_score, 700, "game_id", "player_id", "loaded_at", copies=400
        )
        + isolated_player_rows,
    }


def _events(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    def make_event(_):
        event_time = rng.moment()
        delay = timedelta(
            hours=rng.pick(0, 0, 2, 26, 500, -1), seconds=rng.pick(0, 0, rng.random())
        )
        return {
            "event_id": rng.skewed(2500),
            "user_id": rng.maybe(rng.skewed(60)),
            "event_type": rng.maybe(
                "login", "sent", "sent", "click", "click", "purchase", "Click", ""
            ),
            "event_time": rng.maybe(event_time),
            "received_at": event_time + delay,
            "notification_id": rng.maybe(rng.skewed(20)),
            "campaign_id": rng.maybe(rng.skewed(8)),
            "button_shade": rng.maybe("blue_01", "blue_02", "Blue_01", ""),
            "device": rng.maybe("phone", "tv", "unknown", "TV "),
            "amount_cents": rng.maybe(-500, 0, 1299, 2**40),
        }

    def make_log_line(record_id):
        message = {
            "ACT": rng.maybe("login", " Run ", "PURCHASE", "run", "log in", "run\t", 5),
            "TS": rng.maybe(
                *VALID_TIMESTAMPS * 4, *INVALID_TIMESTAMPS, "1704067200001\n"
            ),
            "QTY": rng.maybe(42, "-7", "007", 12.0, "1,5", 10**18, 10**18 - 1, True),
            "ctx": rng.maybe(
                {"dev": rng.maybe(*NAMES), "a.b": rng.maybe("on", "off")},
                {"Dev": None},
                {},
                "x",
                [1],
            ),
        }
        message.pop(rng.pick("QTY", "ctx", "TS", "", "", "", ""), None)
        payload = json.dumps(
            dict(rng.sample(sorted(message.items()), len(message))),
            ensure_ascii=rng.pick(True, False),
        )
        return {
            "rec_id": record_id,
            "rcv_ts": rng.choice(BOUNDARY_TIMESTAMPS),
            "txn_id": rng.maybe(rng.skewed(150)),
            "uid": rng.maybe(1, 2),
            "msg": rng.pick(
                *[payload] * 6, f" {payload}\n", rng.choice(MALFORMED_MESSAGES)
            ),
        }

    def make_campaign(campaign_id):
        return {
            "campaign_id": campaign_id,
            "campaign_name": rng.maybe("Sale"),
            "channel": rng.maybe("push", "sms", "fax"),
            "category": rng.maybe("books"),
        }

    return {
        "user_events": rng.table(
            make_event, 2500, "event_id", "received_at", copies=300
        ),
        "raw_logs": rng.table(make_log_line, 900, "rec_id"),
        "campaigns": rng.table(make_campaign, 6, "campaign_id"),
    }


def _users(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    snapshot_dates = [
        FIRST_DAY + timedelta(days=n)
        for n in (3, 4, 5, 34, 35, 42, 43, 46, 47, 63, 70, 71, 72, 73)
    ]

    def make_snapshot_row(_):
        return {
            "user_id": rng.randrange(45),
            "snapshot_date": rng.choice(snapshot_dates),
            "email": rng.maybe("a@example.test", " ", ""),
            "birthday": rng.pick(*[date(1990, 1, 1)] * 20, date(1500, 3, 1), None),
            "favorite_food": rng.pick(*["soup"] * 8, "Soup", None),
            "phone_os": rng.pick(*[None] * 12, "one"),
            "job_title": rng.pick(*["baker"] * 20, " "),
            "country": rng.pick(*["Here"] * 8, "There", None),
            "heart_rate": rng.maybe(60, 61),
        }

    def make_contact(index):
        email = rng.pick("u{}@example.test", " U{}@example.test").format(
            rng.randrange(90)
        )
        return {
            "contact_id": index - 20,
            "user_id": rng.pick(None, None, rng.skewed(300)),
            "updated_at": rng.choice(BOUNDARY_TIMESTAMPS),
            "full_name": rng.maybe(*NAMES),
            "email": rng.pick(None, "  ", email),
            "phone": rng.pick("", "+000 0", f"+000 {rng.randrange(120)} "),
            "birthday": rng.maybe(date(1985, 5, 5)),
            "job_title": rng.maybe("welder", "", "\t"),
            "country": rng.maybe("Elsewhere", " "),
        }

    def make_deletion_request(_):
        return {
            "user_id": rng.skewed(80),
            "requested_at": rng.choice(BOUNDARY_TIMESTAMPS),
        }

    # The first snapshot is late, two arrive together, one arrives twice, one is empty, and several are not logged.
    arrival_indices = [(0, 1), (2, 1), (3, 8), (5, 4), (5, 5), (7, 6), (10, 9)]
    deliveries = [
        *(
            (snapshot_dates[date_idx], BOUNDARY_TIMESTAMPS[ts_idx])
            for date_idx, ts_idx in arrival_indices
        ),
        (date(2024, 3, 20), BOUNDARY_TIMESTAMPS[2]),
    ]

    return {
        "user_dump_arrivals": [
            {"delivery_id": n, "snapshot_date": day, "arrived_at": arrived_at}
            for n, (day, arrived_at) in enumerate(deliveries)
        ],
        "user_snapshots": rng.table(
            make_snapshot_row, 1000, "user_id", "snapshot_date", copies=500
        ),
        "crm_contacts": rng.table(make_contact, 400, "contact_id"),
        "user_deletions": rng.table(
            make_deletion_request, 20, "user_id", "requested_at", copies=5
        ),
    }


def _generate_commerce_tables(rng: RandomDataGenerator) -> dict[str, list[dict]]:
    def make_listing_night(_):
        return {
            "listing_id": rng.skewed(12),
            "night": date(2024, 12, 22) + timedelta(days=rng.pick(*range(14), 60)),
            "price_cents": rng.maybe(5000, 5000, 5000, 2**31 - 1),
            "is_available": rng.maybe(*[True] * 8, False),
            "updated_at": rng.choice(BOUNDARY_TIMESTAMPS),
        }

    def make_order(order_key):
        prices = (
            0.004,
            0.006,
            125_000.0,
            250_000.0,
            450_000.0,
            -1.0,
            float("nan"),
            float("inf"),
        )
        return {
            "o_orderkey": order_key,
            "o_custkey": rng.maybe(rng.skewed(40)),
            "o_totalprice": rng.maybe(*prices),
            "o_orderdate": rng.maybe(
                datetime(1995, 1, 1),
                datetime(1996, 12, 31, 23, 59),
                datetime(1999, 6, 1),
            ),
        }

    return {
        "listing_nights": rng.table(
            make_listing_night, 500, "listing_id", "night", "updated_at", copies=200
        ),
        "orders": rng.table(make_order, 500, "o_orderkey"),
    }
