"""Builders for small test datasets. All stores, values and text are synthetic."""

import datetime as dt
import math
import random
from itertools import count
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.sources import schemas

TABLES = {
    "store_history": schemas.STORE_HISTORY_SCHEMA,
    "horizon_days": schemas.HORIZON_DAYS_SCHEMA,
    "store_profiles": schemas.STORE_PROFILES_SCHEMA,
    "holiday_calendar": schemas.HOLIDAY_CALENDAR_SCHEMA,
    "issued_forecasts": schemas.ISSUED_FORECASTS_SCHEMA,
    "upload_lines": schemas.UPLOAD_LINES_SCHEMA,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

LAST_DAY = dt.date(2020, 12, 20)


def day_at_offset(offset: int) -> dt.date:
    """Return the date ``offset`` days after the last day of history."""
    return LAST_DAY + dt.timedelta(days=offset)


def report(
    report_id,
    store_id,
    date,
    sales,
    customers=1,
    is_open=1,
    promo=0,
    school_holiday=0,
    remark=None,
) -> tuple:
    received_at = dt.datetime(2021, 1, 1) + dt.timedelta(seconds=report_id)
    return (
        report_id,
        store_id,
        date,
        sales,
        customers,
        is_open,
        promo,
        school_holiday,
        received_at,
        remark,
    )


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in TABLES[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all six tables to ``folder`` as Parquet. Tables omitted from ``rows`` are written empty."""
    for table_name in TABLES:
        write_table(
            folder / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return str(folder)


def edge_case_reports() -> list[tuple]:
    """Build reports with gaps, corrections, duplicates, null keys and degenerate time series."""
    rng, ids = random.Random(1), count(1)

    def random_flag():
        return rng.choice([0, 1, 1, 1, 0, 1, None, 2])

    series_by_store = {
        1: {
            days_ago: rng.choice([0, *[rng.randint(50, 150)] * 12, 900])
            for days_ago in range(420)
            if rng.random() > 0.04
        },
        2: {days_ago: 7 for days_ago in range(3, 52)},
        3: {days_ago: 0 for days_ago in range(60)},
        4: {days_ago: 1000 - 3 * days_ago for days_ago in range(70)},
        5: {0: 12},
        6: {days_ago: rng.randint(1, 9) for days_ago in (1, 2, 4)},
        7: {
            days_ago: rng.randint(1, 99)
            for days_ago in [*range(100, 130), *range(300, 400, 7)]
        },
        8: {days_ago: 10**9 + rng.randint(0, 5000) for days_ago in range(80)},
        9: {days_ago: (20, 40)[days_ago % 2] for days_ago in range(45)},
    }
    rows = [
        report(
            next(ids),
            store_id,
            day_at_offset(-days_ago),
            sales,
            rng.choice([None, *[sales // 3] * 9]),
            random_flag(),
            random_flag(),
            random_flag(),
        )
        for store_id, series in series_by_store.items()
        for days_ago, sales in series.items()
    ]
    rows += [
        report(next(ids), 1, day_at_offset(-5), running_total)
        for running_total in range(200)
    ]
    rows += [
        report(
            next(ids),
            1,
            day_at_offset(-rng.randrange(420)),
            rng.choice([None, -4, 0, 77]),
        )
        for _ in range(30)
    ]
    rows += [
        report(next(ids), 1, day_at_offset(30), 50),
        report(next(ids), 1, day_at_offset(30), None),
        report(next(ids), 10, day_at_offset(-1), -1),
        report(next(ids), None, day_at_offset(90), 5),
        report(next(ids), None, day_at_offset(90), 6),
        report(next(ids), 2, None, 5),
        report(next(ids), None, None, None),
    ]
    remarks = [
        "",
        " ",
        'a "quoted", text',
        "two\nlines",
        "back\\slash\r\nnext",
        "señal 在庫",
        "null",
        "#1",
    ]
    rows += [
        report(next(ids), 11, day_at_offset(-days_ago), days_ago, remark=text)
        for days_ago, text in enumerate(remarks)
    ]
    rows += rng.sample(rows, 40) + rows[-12:]
    rng.shuffle(rows)
    return rows


def edge_case_forecasts() -> list[tuple]:
    """Build two forecast batches with near-identical model names, duplicates and invalid values."""
    rng = random.Random(2)
    edge_case_values = [None, math.nan, math.inf, -math.inf, -5.5, 0.0]
    rows = [
        (
            (
                store_id,
                day_at_offset(offset),
                model,
                day_at_offset(0 if offset > 0 else -20),
                round(rng.uniform(0, 150), 2),
            )
            if rng.random() > 0.1
            else (
                store_id,
                day_at_offset(offset),
                model,
                day_at_offset(0 if offset > 0 else -20),
                rng.choice(edge_case_values),
            )
        )
        for model in ["central", "Central", ' a.b, "c" ', ""]
        for store_id in (1, 2, 3, 5, 20)
        for offset in range(-24, 38)
        if rng.random() > 0.15 and offset != 9
    ]
    rows += [
        (2, day_at_offset(-days_ago), "perfect", day_at_offset(-20), 7.0)
        for days_ago in range(3, 10)
    ]
    rows += [
        (4, day_at_offset(offset), "future only", day_at_offset(0), 10.0)
        for offset in range(1, 22)
    ]
    return rows + rng.sample(rows, 30)


def edge_case_uploads() -> list[tuple]:
    # Synthetic CSV content, deliberately malformed.
    lines_by_file = {
        1: [
            "Store,Date,Sales",
            "1,2020-12-19,5",
            " 1 , 2020-12-19 , 6 ",
            "2,2020-12-10,7",
            "Store,Date,Sales",
        ]
        + [
            "99,2020-02-29,0",
            "1,2021-02-29,1",
            "1,0000-01-01,1",
            "1,0001-01-01,1",
            "1,2020-1-1,1",
            "-1,2020-01-01,1",
        ]
        + [
            "1,2020-01-01,-1",
            "1,2020-01-01,",
            "1,2020-01-01,1.5",
            "1,2020-01-01," + "9" * 19,
            "٣,2020-01-01,1",
        ]
        + [
            None,
            "",
            "1,2020-01-01",
            "1,2020-01-01,1,",
            '"1","2020-01-02","3"',
            '1,"2020-01-01,3',
            '1, "2020-01-01",3',
        ]
        + [
            '1,2020-01-01,3"',
            '"1"1,2020-01-01,3',
            "1,2020-01-01,3\n",
            "1,2020-01-01,\t3",
            "007,9999-12-31,08",
        ],
        2: [
            '"remark, ""free""", SALE DATE ,store_no,,Ratio',
            '"x, ""y""",2020-12-19,1,,-1.5',
            '"",2020-12-19,1,,2',
        ],
        3: [
            "Date,Store,Sales,Note",
            "2020-12-19,1,8,",
            '2020-12-18,4,1,"' + 'long, ""text"" ' * 5000 + '"',
        ],
        4: ["Branch,Date,Turnover", "1,2020-01-01,1."],
        5: [None, "1,2020-01-01,1"],
        6: ['"Store,Date,Sales', "1,2020-01-01,1"],
        7: [""],
    }
    rows = [
        (file_id, line_number, f"upload_{file_id}.csv", text)
        for file_id, lines in lines_by_file.items()
        for line_number, text in enumerate(lines, start=1)
    ]
    return [*rows, (8, 2, "headless.csv", "1,2020-01-01,1")]


def edge_case_tables() -> dict[str, list[tuple]]:
    rng, ids = random.Random(3), count(1)
    horizon_keys = [
        (store_id, day_at_offset(offset))
        for store_id in (1, 2, 5, 7, 20)
        for offset in range(1, 35)
        if offset != 12
    ]
    horizon_keys += [
        (1, day_at_offset(-3)),
        (1, day_at_offset(0)),
        (4, day_at_offset(-500)),
        *[(8, day_at_offset(-4))] * 40,
        (8, day_at_offset(1)),
    ]
    return {
        "store_history": edge_case_reports(),
        "horizon_days": [
            (next(ids), *key, rng.choice([0, 1, None]), rng.choice([0, 1]), 0)
            for key in horizon_keys
        ],
        "store_profiles": [
            (1, " Mall", "wide", "A1", 100, 250.0, "two\nlines"),
            (2, "mall ", "", "A1", 300, math.nan, None),
            (3, "ÉTAL", None, None, None, 40.0, ""),
            (4, "zoo", "  ", "a1 ", 300, 0.1, None),
            (8, None, "Wide", "A2", 50, 0.1, None),
            (30, "web", "full", "A2", 1, 1.0, None),
        ],
        "holiday_calendar": [
            (day_at_offset(-10), "A1", "Lantern Day"),
            (day_at_offset(-10), "A1", " lantern DAY "),
            (day_at_offset(-10), "A1", "Fête, small"),
            (day_at_offset(-11), "A1", None),
            (day_at_offset(-12), "A2", " "),
            (day_at_offset(-13), None, "Nowhere"),
            (day_at_offset(5), "A1", "Year Turn"),
            (day_at_offset(5), "A1", "Year Turn"),
        ],
        "issued_forecasts": edge_case_forecasts(),
        "upload_lines": edge_case_uploads(),
    }


class SyntheticChain:
    """Eight stores with a known sales trend, weekly and yearly seasonality, promotion lift and 3% noise.

    Stores close on Sundays and holidays. ``days`` also includes actual sales for the 42-day forecast horizon.
    """

    WEEK = (1.3, 1.0, 0.9, 0.95, 1.15, 1.25, 0.0)
    YEAR_AMPLITUDE = 0.15
    PROMO_LIFT = 0.3

    def __init__(self):
        rng = random.Random(4)
        self.holidays = [day_at_offset(offset) for offset in range(-790, 42, 45)]
        promo_weeks = {week for week in range(-120, 7) if rng.random() < 0.4}
        rows = []
        for store_id in range(1, 9):
            for offset in range(-799, 43):
                date = day_at_offset(offset)
                promo = int(offset // 7 in promo_weeks)
                is_open = int(date.weekday() != 6 and date not in self.holidays)
                level = (
                    1000
                    * (2 + store_id)
                    * (1 + 0.0001 * offset)
                    * self.WEEK[date.weekday()]
                )
                sales = (
                    is_open
                    * level
                    * (1 + self.yearly(date))
                    * (1 + self.PROMO_LIFT * promo)
                    * rng.gauss(1, 0.03)
                )
                rows.append(
                    (store_id, date, round(sales), is_open, promo, rng.randint(0, 1))
                )
        self.days = pd.DataFrame(
            rows,
            columns=["store_id", "trade_date", "sales", "is_open", "promo", "school"],
        )

    def yearly(self, date: dt.date) -> float:
        return self.YEAR_AMPLITUDE * math.sin(2 * math.pi * date.toordinal() / 365.25)

    @property
    def future(self) -> pd.DataFrame:
        return self.days[(self.days.trade_date > LAST_DAY) & (self.days.store_id <= 6)]

    def tables(self, tampered_days: int = 0) -> dict[str, list[tuple]]:
        history = []
        for report_id, (store_id, date, sales, *flags) in enumerate(
            self.days.itertuples(index=False)
        ):
            sales = 3 * sales + 500 if date > day_at_offset(-tampered_days) else sales
            if date <= LAST_DAY:
                history.append(
                    report(report_id, store_id, date, sales, sales // 9, *flags)
                )
        return {
            "store_history": history,
            "horizon_days": list(self.future.drop(columns="sales").itertuples()),
            "store_profiles": [
                (n, "mall", "wide", "A1", 100 * n, 900.0 / n, None) for n in range(1, 9)
            ],
            "holiday_calendar": [(date, "A1", "Feast") for date in self.holidays],
        }
