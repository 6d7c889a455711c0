"""Small, randomly generated synthetic tables that cover the reports' edge cases.

Coordinates cluster at the pole, on the antimeridian and near (0, 0). Timestamps span the end of
daylight saving time and often differ by exactly a threshold value. Keys are skewed: a third of the
rows share one line and one vehicle.
"""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from buslake.functions.clock import LOCAL_TIMEZONE
from tests.support import make_df

_START_TIME = datetime(2019, 2, 16, 22, tzinfo=timezone.utc)
_CENTRE_COORDINATES = [
    (-23.55, -46.63),
    (-23.556, -46.63),
    (10.0, 180.0),
    (89.999, 0.0),
    (0.001, 0.0),
]
_INVALID_COORDINATES = [(0.0, 0.0), (None, -46.6), (-235.5, -46.6), (float("nan"), 1.0)]
_NON_NULLABLE_COLUMNS = {"nome_arquivo", "captured_at", "row_no", "file_name"}


class _EdgeCaseGenerator(random.Random):
    def code(self, cardinality: int) -> int:
        return 1 if self.random() < 1 / 3 else self.randint(1, cardinality)

    def place(self, line: int) -> tuple:
        if self.random() < 0.04:
            return self.choice(_INVALID_COORDINATES)
        latitude, longitude = _CENTRE_COORDINATES[line % len(_CENTRE_COORDINATES)]
        max_jitter = 180 if latitude > 89 else 0.003
        longitude = (
            longitude + self.uniform(-max_jitter, max_jitter) + 180
        ) % 360 - 180
        return min(latitude + self.uniform(-0.003, 0.003), 89.99999), longitude

    def poll(self) -> dict:
        poll_time = _START_TIME + timedelta(
            seconds=self.randrange(300) * self.choice([60, 120])
        )
        lag_s = self.choice([0, 0, 60, 300, -60, 86_400, self.uniform(0, 400)])
        return {
            "nome_arquivo": f"{poll_time:%d%H}{poll_time.minute // 4}.parquet",
            "captured_at": poll_time
            + timedelta(microseconds=self.choice([0, 0, 0, 1])),
            "horario_localizacao": poll_time - timedelta(seconds=lag_s),
            "acessivel": self.random() < 0.5,
        }

    def position(self) -> dict:
        vehicle = self.code(30)
        line = vehicle % 7 if self.random() < 0.9 else self.code(7)
        coordinates = dict(
            zip(("latitude_veiculo", "longitude_veiculo"), self.place(line))
        )
        keys = {"codigo_linha": line, "prefixo_veiculo": vehicle}
        return {
            **self.poll(),
            **keys,
            **coordinates,
            "letreiro_completo": f"n00{line}-10",
        }

    def prediction(self, stops: list[dict]) -> dict:
        stop, poll = self.choice(stops), self.poll()
        poll["captured_at"] -= timedelta(minutes=poll["captured_at"].minute % 5)
        arrival_time = poll["captured_at"] + timedelta(
            minutes=self.choice([-1, 719, 720, *range(40)])
        )
        arrival_hhmm = f"{arrival_time.astimezone(ZoneInfo(LOCAL_TIMEZONE)):%H:%M}"
        return {
            **poll,
            "codigo_linha": stop["codigo_linha"],
            "codigo_parada": stop["codigo_parada"],
            "latitude_parada": stop["latitude"],
            "longitude_parada": stop["longitude"],
            "prefixo_veiculo": stop["codigo_linha"] + self.choice([0, 0, 7]),
            "horario_chegada": self.choice(
                [arrival_hhmm] * 20 + ["24:00", "", f"{arrival_hhmm}\n", "7:05"]
            ),
        }

    def ridership(self) -> dict:
        service_date = date(2024, 10, 1) + timedelta(days=self.randrange(150))
        counts = [
            *map(str, [*range(0, 900, 9), 12.0, -3, 12.5, " 7", 2**31 - 1, 2**31])
        ]
        return {
            "file_name": self.choice(["Consolidado 11-Novembro-2024.csv", "other.csv"]),
            "data_servico": self.choice(
                [f"{service_date:%d/%m/%Y}"] * 30 + ["31/02/2024", "1/2/2024"]
            ),
            "grupo": self.choice(["Troncal", "troncal", "ç" * 100, "x" * 101]),
            "lote": "L1",
            "empresa": self.choice(["Viação", "Viação ", "Via\N{COMBINING TILDE}o"]),
            "linha": f"n00{self.code(15)}10 - CENTRO",
            "passageiros_pagantes": self.choice(counts),
            "passageiros_com_gratuidade": self.choice(counts),
            "tot_passageiros_transportados": self.choice(counts),
        }

    def soiled(self, rows: list[dict]) -> list[dict]:
        def drop_random_fields(row: dict) -> dict:
            return {
                key: row[key]
                for key in row
                if key in _NON_NULLABLE_COLUMNS or self.random() > 0.02
            }

        rows = [drop_random_fields(row) for row in rows]
        return rows + self.sample(rows, len(rows) // 10)


def write_edge_case_tables(
    spark: SparkSession, output_dir: Path, seed: int = 1
) -> None:
    """Generate the flat input tables and write them to `output_dir` as Parquet."""
    generator = _EdgeCaseGenerator(seed)
    stop_coordinates = {code: generator.place(code // 20) for code in range(400)}
    line_stops = [
        {
            "codigo_linha": line,
            "codigo_parada": code,
            **dict(zip(("latitude", "longitude"), coordinates)),
        }
        for line in range(60)
        for code in generator.sample(
            range(line % 19 * 20, line % 19 * 20 + 22), generator.randint(1, 21)
        )
        for coordinates in [stop_coordinates[code]]
    ]
    bus_stops = [
        {
            "cp": code % 380,
            "np": generator.choice(["Rua", "", " TERMINAL A", "Praça"]),
            "py": y,
            "px": x,
        }
        for code, (y, x) in stop_coordinates.items()
    ]
    active_line_stops = [stop for stop in line_stops if stop["codigo_linha"] < 7]
    tables = {
        "vehicle_positions": [generator.position() for _ in range(3000)],
        "arrival_predictions": [
            generator.prediction(active_line_stops) for _ in range(3000)
        ],
        "ridership_rows": [generator.ridership() for _ in range(3000)],
        "line_stops": line_stops,
        "bus_stops": bus_stops,
        "bus_lines": [
            {
                "row_no": row_no,
                "cl": row_no % 40,
                "lt": generator.choice([f"N00{row_no}", ""]),
                "tl": 10,
            }
            for row_no in range(50)
        ],
    }
    for name, rows in tables.items():
        make_df(spark, name, generator.soiled(rows)).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
