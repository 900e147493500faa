"""Made-up invoice lines, and plain Python versions of the arithmetic, for tests
that work out expected tables from the lines themselves."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

from pyspark.sql import DataFrame

FACT_SCHEMA = """factura string, sku string, cliente_id long, fecha date, fecha_hora timestamp_ntz, hora int, pais string,
    cantidad long, precio_unitario double, importe decimal(18,2), tipo_linea string, naturaleza string,
    precio_valido boolean, computa_ingreso boolean"""
REGIONS = {"United Kingdom": "Reino Unido", "France": "Resto de Europa", "Germany": "Resto de Europa", "Japan": "Asia-Pacifico"}
COUNTRIES = [(p, REGIONS.get(p, "Sin clasificar"), p == "United Kingdom") for p in [*REGIONS, "Atlantida"]]
DAYS = ["Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo"]


class Line(dict):
    """One line of the line fact; columns are attributes."""

    __getattr__ = dict.__getitem__

    @property
    def sale(self) -> bool:
        return self.naturaleza == "venta"

    @property
    def returned(self) -> bool:
        return self.naturaleza == "devolucion"

    @property
    def shipped(self) -> bool:
        return self.tipo_linea in ("producto", "envio")

    @property
    def revenue(self) -> bool:
        return self.computa_ingreso and self.sale


def made_up_lines(seed: int = 11, invoices: int = 260) -> list[Line]:
    """Sales, credit notes, write-offs, free and undated lines over five months."""
    pick, out = Random(seed), []
    skus = [str(10000 + i) for i in range(18)] + ["POST", "M"]
    home = {c: pick.choice([p for p, _, _ in COUNTRIES]) for c in range(1, 31)}
    for i in range(invoices):
        customer = pick.choice([-1, *range(1, 31), 1, 2, 3])
        country = home.get(customer, "United Kingdom") if pick.random() < 0.9 else "France"
        credit = pick.random() < 0.15
        at = dt.datetime(2024, 1, 1, 8) + dt.timedelta(days=pick.randint(0, 140), hours=pick.randint(0, 9))
        for sku in pick.sample(skus, pick.randint(1, 6)):
            quantity = -pick.randint(1, 9) if credit or pick.random() < 0.04 else pick.randint(1, 40)
            price = pick.choice([0, 0.5, 1.25, 2.95, 7.5, 19.99])
            kind = {"POST": "envio", "M": "ajuste"}.get(sku, "producto")
            day = None if i == 7 else at
            out.append(Line(
                factura=("C" if credit else "") + str(5000 + i), sku=sku, cliente_id=customer, fecha=day and day.date(),
                fecha_hora=day, hora=day and day.hour, pais=country, cantidad=quantity, precio_unitario=float(price),
                importe=Decimal(str(price)) * quantity, tipo_linea=kind,
                naturaleza="devolucion" if credit else "baja_inventario" if quantity < 0 else "venta",
                precio_valido=price > 0, computa_ingreso=price > 0 and kind != "ajuste",
            ))
    return out


def fact(spark, lines: list[Line]) -> DataFrame:
    return spark.createDataFrame([tuple(x.values()) for x in lines], FACT_SCHEMA)


def ratio(a, b, digits: int | None, factor: int = 1) -> float | None:
    """factor * a / b, rounded half away from zero; null when b is null or zero."""
    if a is None or not b:
        return None
    exact = factor * Fraction(a) / Fraction(b)
    if digits is None:
        return float(exact)
    whole = int(abs(exact) * 10**digits + Fraction(1, 2))
    return (whole if exact >= 0 else -whole) / 10**digits


def total(lines, column: str = "importe"):
    """Sum of a column, null without lines."""
    values = [x[column] for x in lines]
    return sum(values) if values else None


def distinct(lines, column: str) -> int:
    return len({x[column] for x in lines})


def grouped(lines, key) -> dict:
    out = defaultdict(list)
    for x in lines:
        out[key(x)].append(x)
    return out


def tiles(order: list, k: int) -> dict:
    """Which of k groups each item of a sorted list falls into, as NTILE deals them."""
    size, more = divmod(len(order), k)
    cuts = [i for i in range(k) for _ in range(size + (i < more))]
    return {item: cut + 1 for item, cut in zip(order, cuts)}


def median(values: list) -> float:
    values = sorted(values)
    return float(Fraction(values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2)


def cents(x) -> Decimal:
    return Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP)


def check(df: DataFrame, rows, close: tuple[str, ...] = ()) -> None:
    """The table holds exactly these rows, in any order. Columns in ``close`` are
    unrounded quotients, equal to 12 digits."""
    at = [i for i, c in enumerate(df.columns) if c in close]
    plain = lambda row: tuple(float(f"{x:.12g}") if i in at and x is not None else x for i, x in enumerate(row))
    found, wanted = Counter(plain(r) for r in df.collect()), Counter(plain(r) for r in rows)
    assert found == wanted, (list((found - wanted).items())[:5], list((wanted - found).items())[:5])
