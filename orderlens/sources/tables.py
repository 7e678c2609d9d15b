"""The shop's Parquet tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import configure


class Tables:
    """Lazily loads the tables stored as ``<table>.parquet`` in one directory.

    Creating an instance applies the library's required settings to the session.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = configure(spark)
        self._folder = folder

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}.parquet")

    @cached_property
    def items(self) -> DataFrame:
        """One row per order line."""
        return self._read("pedidos")

    @cached_property
    def legacy_items(self) -> DataFrame:
        """Order lines from the legacy system, with the timestamp ``data_pedido`` as event time."""
        return self._read("pedidos_legado")

    @cached_property
    def payments(self) -> DataFrame:
        """One row per payment record."""
        return self._read("pagamentos")

    @cached_property
    def item_deliveries(self) -> DataFrame:
        """Delivered CSV files, one row per line of text."""
        return self._read("pedidos_csv")

    @cached_property
    def payment_deliveries(self) -> DataFrame:
        """Delivered JSON Lines files, one row per line of text."""
        return self._read("pagamentos_json")

    @cached_property
    def states(self) -> DataFrame:
        """Lookup table of state codes and their regions."""
        return self._read("ufs")

    @cached_property
    def requests(self) -> DataFrame:
        """Report requests, each with a period and a payment outcome."""
        return self._read("solicitacoes")
