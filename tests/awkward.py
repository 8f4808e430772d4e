"""Generate small tables with a high rate of data quality issues of every kind.

All data is synthetic and deliberately corrupted. Values are sampled from small pools to produce
duplicate ids, ties and timestamps on window boundaries.
"""

import csv
import io
import random
from datetime import datetime, timedelta

from touchline.schemas import INTEGER, RAW_TABLES, SCHEMAS

TEAM_NAMES = [
    "Arden",
    "Borea",
    "Corin",
    "Düna",
    "Elmet",
    "Germany",
    "West Germany",
    "East Germany",
    "west germany",
    " Arden",
    "Du\N{COMBINING DIAERESIS}na",
    'The "Reds", Corin',
    "\N{SOCCER BALL}",
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
]
STAGES = [
    "group stage",
    "group stage",
    "league",
    "final round",
    "round of 16",
    "quarter-finals",
    "semi-finals",
    "third-place match",
    "final",
    "Final",
]
DATES = [
    "1999-12-31",
    "2000-02-29",
    "2008-06-01",
    "2019-07-01",
    "2021-01-01",
    "2024-03-10",
]
MALFORMED_DATES = [
    "1999-02-30",
    "31/07/1999",
    "unknown",
    "1999-7-4",
    "2000-01-01 ",
    "2000-01-01\n",
]
RESULTS = ["home team win", "away team win", "draw"]
GIVEN_NAMES = [
    "Ada",
    "ada\t",
    "not applicable",
    " not applicable",
    "\N{NO-BREAK SPACE}",
]
FAMILY_NAMES = ["Kern", "Karn", "Kerne", "KERN\N{NO-BREAK SPACE}", "Lind", "Lïnd", " "]
EDGE_CASE_STRINGS = [
    'says "hi", twice',
    "two\nlines",
    "two\r\nlines",
    "ends in \\",
    "NA",
    "",
    "  #  ",
]
EDGE_CASE_NUMBERS = [
    "two",
    "1.5",
    " 1",
    "+7",
    "-0",
    "1e3",
    "9223372036854775808",
    "NA",
    "1\n",
    "٣",
]

# Ten minutes before daylight saving time starts in the test session's time zone.
START_TIME = datetime(2024, 3, 10, 1, 50)
OFFSET_SECONDS = [
    0,
    0.000001,
    60,
    599.999999,
    600,
    600.000001,
    1200,
    1500,
    1800.5,
    4200,
    90000,
]


class _RandomDataGenerator(random.Random):
    def maybe(self, values):
        return None if self.random() < 0.06 else self.choice(values)

    def id(self, prefix, count):
        return self.maybe([f"{prefix}{i}" for i in range(count)])

    def team(self):
        return self.maybe(TEAM_NAMES[:8] * 3 + TEAM_NAMES)

    def moment(self):
        return START_TIME + timedelta(seconds=self.choice(OFFSET_SECONDS))

    def tournaments(self):
        hosts = [*TEAM_NAMES[:8], "Arden, Borea", "West Germany ,Germany,Corin"]
        return {
            **{field.name: self.maybe([0, 1]) for field in SCHEMAS["tournaments"][10:]},
            "tournament_id": self.id("t", 24),
            "tournament_name": self.maybe(
                ["Men's Cup"] * 6 + ["WOMEN'S Cup", "Sportswomen, Open"]
            ),
            "year": self.maybe([1999, 2000, 2008, 2019, 2020, 2024]),
            "host_country": self.maybe(hosts),
            "winner": self.team(),
            "count_teams": self.maybe([8, 16]),
        }

    def matches(self):
        return {
            "tournament_id": self.id("t", 26),
            "match_id": self.id("m", 300),
            "match_date": self.maybe(DATES * 8 + MALFORMED_DATES),
            "stage_name": self.maybe(STAGES),
            "group_name": self.maybe(["Group A", "not applicable"]),
            "home_team_id": self.id("id", 2),
            "away_team_id": self.id("id", 2),
            "home_team_name": self.team(),
            "away_team_name": self.team(),
            "home_team_score": self.maybe([0, 1, 1, 2, 2, 3, -1]),
            "away_team_score": self.maybe([0, 1, 1, 2, 2, -3]),
            "result": self.maybe(RESULTS * 5 + ["Draw"]),
            "extra_time": self.maybe([0, 1]),
            "penalty_shootout": self.maybe([0, 0, 1]),
        }

    def players(self):
        return {
            "player_id": self.id("p", 90),
            "given_name": self.maybe(GIVEN_NAMES),
            "family_name": self.maybe(FAMILY_NAMES),
            "birth_date": self.maybe(
                ["1970-01-01", "1980-05-05", "1900-01-01", "1980-02-30"]
            ),
            "notes": self.maybe(EDGE_CASE_STRINGS),
        }

    def goals(self):
        return {
            "goal_id": self.id("g", 3000),
            "match_id": self.id("m", 310) if self.random() < 0.8 else "m1",
            "player_id": self.id("p", 12),
            "given_name": self.maybe(GIVEN_NAMES[:3]),
            "family_name": self.maybe(FAMILY_NAMES[3:5]),
            "player_team_id": self.id("id", 2),
            "player_team_name": self.maybe(["Arden", "West Germany", "Germany"]),
            "minute_regulation": self.maybe([1, 15, 45, 46, 90, 130]),
            "minute_stoppage": self.maybe([0, 0, 2]),
            "own_goal": self.maybe([0] * 8 + [1, 2]),
            "penalty": self.maybe([0, 1]),
        }

    def match_updates(self):
        return {
            **self.matches(),
            "match_id": self.id("m", 30) if self.random() < 0.8 else self.id("new", 9),
            "home_team_name": self.maybe([*TEAM_NAMES, "Newcomer"]),
            "change_type": self.maybe(["upsert"] * 4 + ["delete", "delete", "UPSERT"]),
            "changed_at": self.maybe([self.moment()]),
            "received_at": self.moment() + timedelta(days=self.choice([0, 30])),
        }

    def goal_feed(self):
        return {
            "kind": self.maybe(["goal"] * 5 + ["revoke", "Goal"]),
            "goal_id": self.id("g", 8),
            "match_id": self.id("m", 25),
            "side": self.maybe(["home", "home", "away", "away", "HOME"]),
            "player_id": self.id("p", 5),
            "event_time": self.maybe([self.moment()]),
            "received_at": self.moment(),
        }

    def records(self, table_name, count):
        sequence_column = SCHEMAS[table_name].names[0]
        records = [
            {sequence_column: i, **getattr(self, table_name)()} for i in range(count)
        ]
        records += self.sample(records, count // 10)
        self.shuffle(records)
        return records

    def csv_content(self, table_name):
        schema = SCHEMAS[table_name]
        header = [column for column in schema.names if self.random() < 0.95] + [
            "remark"
        ]
        self.shuffle(header)
        buffer = io.StringIO(
            self.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}", "\n"]), newline=""
        )
        buffer.seek(0, io.SEEK_END)
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=self.choice(["\n", "\r\n"])
        )
        writer.writerow(header)
        int_columns = [field.name for field in schema if field.dataType == INTEGER]
        for record in self.records(table_name, self.choice([0, 10, 10, 10])):
            if self.random() < 0.2:
                record.update(
                    {
                        self.choice(int_columns): self.choice(EDGE_CASE_NUMBERS)
                        for _ in range(2)
                    }
                )
            fields = [record.get(column) for column in header] + ["", "x"]
            num_fields = len(header) + self.choice([0] * 12 + [1, 2, -3, -len(header)])
            writer.writerow(fields[:num_fields])
        return (
            buffer.getvalue().rstrip("\r\n")
            if self.random() < 0.3
            else buffer.getvalue()
        )

    def csv_files(self):
        contents = {
            (delivery_id, f"{name}.csv"): self.csv_content(name)
            for delivery_id in range(8)
            for name in RAW_TABLES
        }
        del contents[0, "goals.csv"]
        contents[1, "players.csv"] = ""
        contents[2, "matches.csv"] = "\N{ZERO WIDTH NO-BREAK SPACE}\r\n\n"
        contents[3, "Matches.csv"] = self.csv_content("matches")
        contents[9, "../readme.txt"] = 'not "CSV'
        return [
            dict(
                delivery_id=delivery_id,
                file_name=name,
                received_at=self.moment(),
                content=content,
            )
            for (delivery_id, name), content in contents.items()
        ]


def tables(seed):
    generator = _RandomDataGenerator(seed)
    row_counts = dict(
        tournaments=40,
        matches=500,
        players=150,
        goals=1800,
        match_updates=150,
        goal_feed=300,
    )
    aliases = [
        ("Arden", "Elmet"),
        ("Arden", "Borea"),
        ("Borea", "Step 1"),
        ("Step 1", "Step 2"),
        ("Step 2", "Step 3"),
        ("Step 3", "Corin"),
        ("Corin", "Corin"),
        ("Arden", None),
        (None, "Düna"),
        ("Elmet", "Germany"),
        ("Germany", "East Germany"),
        ("East Germany", "Germany"),
    ]
    return {
        **{name: generator.records(name, count) for name, count in row_counts.items()},
        "team_aliases": [
            dict(former_name=old, successor_name=new) for old, new in aliases
        ],
        "csv_files": generator.csv_files(),
    }
