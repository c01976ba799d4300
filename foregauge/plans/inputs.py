"""Input DataFrames shared by the named jobs and reports."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.operators import cleaning, pairing
from foregauge.operators.lookup import join_dimension
from foregauge.schemas import (
    ACTUAL,
    DIM_CITIES,
    FACT_ACTUAL,
    FACT_FORECAST,
    FACT_TABLES,
    FORECAST,
    LOCATION_KEY,
    RAW_READINGS,
    TEMPERATURE,
)
from foregauge.session import checkpoint_dataframe
from foregauge.sources.tables import read_table


class Inputs:
    """Lazy views of the tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def cities(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, DIM_CITIES)

    @cached_property
    def actuals(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, FACT_ACTUAL)

    @cached_property
    def forecasts(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, FACT_FORECAST)

    @property
    def facts(self) -> dict[str, DataFrame]:
        return {ACTUAL: self.actuals, FORECAST: self.forecasts}

    @property
    def all_facts(self) -> DataFrame:
        """The union of the actuals and all forecast versions."""
        return self.actuals.unionByName(self.forecasts)

    @property
    def city_actuals(self) -> DataFrame:
        """The actuals inner-joined to the city dimension."""
        return join_dimension(
            self.actuals, self.cities, LOCATION_KEY, spread_by=["time"], how="inner"
        )

    @cached_property
    def raw_readings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, RAW_READINGS)

    @property
    def readings(self) -> DataFrame:
        """All raw readings, with NaN replaced by null."""
        return cleaning.replace_nan_measures(self.raw_readings)

    @property
    def usable_readings(self) -> DataFrame:
        """The raw readings that have a non-null key, with NaN replaced by null."""
        return cleaning.clean_readings(self.raw_readings)

    @property
    def reading_tables(self) -> dict[str, DataFrame]:
        """The raw readings and both fact tables, unmodified and keyed by table name."""
        fact_dfs = {
            FACT_TABLES[fact_type].name: df for fact_type, df in self.facts.items()
        }
        return {RAW_READINGS.name: self.raw_readings, **fact_dfs}

    def pairs(self, measure: str = TEMPERATURE) -> DataFrame:
        """Join forecasts with a positive lead time to their actuals, at known cities or not."""
        return pairing.filter_verifiable_pairs(
            pairing.pair_measure(self.actuals, self.forecasts, measure)
        )

    def scored_pairs(self, measure: str = TEMPERATURE) -> DataFrame:
        """Return the :meth:`pairs` whose predicted and actual values are both non-null."""
        return pairing.filter_complete_pairs(self.pairs(measure))

    def stated_chances(self) -> DataFrame:
        """Return ``lead_day``, precipitation ``stated_probability`` and ``wet`` (0/1) per pair."""
        measures = {"chance": "precipitation_probability", "amount": "precipitation"}
        pairs_df = pairing.filter_verifiable_pairs(
            pairing.pair_measures(self.actuals, self.forecasts, measures)
        )
        probability = F.col("predicted_chance")
        amount = F.col("actual_amount")
        return pairs_df.filter(probability.isNotNull() & amount.isNotNull()).select(
            "lead_day",
            probability.alias("stated_probability"),
            (amount > 0).cast("int").alias("wet"),
        )

    def with_newest_actual(self, hourly_df: DataFrame) -> DataFrame:
        """Add ``newest_actual``, the time of the latest actual at each row's location, if any."""
        latest_df = self.actuals.groupBy(LOCATION_KEY).agg(
            F.max("time").alias("newest_actual")
        )
        return join_dimension(
            hourly_df, checkpoint_dataframe(latest_df), LOCATION_KEY, spread_by=["time"]
        )

    def at_cities(self, df: DataFrame) -> DataFrame:
        """Inner-join the city dimension. Intended for inputs with few rows per location."""
        return df.join(self.cities, LOCATION_KEY)

    def by_city_id(self, df: DataFrame) -> DataFrame:
        """Join as in :meth:`at_cities`, but only replace the coordinates with ``city_id``."""
        return self.at_cities(df).select("city_id", *df.drop(*LOCATION_KEY).columns)
