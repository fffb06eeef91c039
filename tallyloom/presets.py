"""Default reference data for a load: states and presidential terms."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.schemas import TABLE_SCHEMAS

# The 36 states and the capital territory: (name, geopolitical zone, oil status, local government count).
DEFAULT_STATES = (
    ("Abia", "South East", "Marginal", 17),
    ("Adamawa", "North East", "No", 21),
    ("Akwa Ibom", "South South", "Yes", 31),
    ("Anambra", "South East", "No", 21),
    ("Bauchi", "North East", "No", 20),
    ("Bayelsa", "South South", "Yes", 8),
    ("Benue", "North Central", "No", 23),
    ("Borno", "North East", "No", 27),
    ("Cross River", "South South", "Marginal", 18),
    ("Delta", "South South", "Yes", 25),
    ("Ebonyi", "South East", "No", 13),
    ("Edo", "South South", "Yes", 18),
    ("Ekiti", "South West", "No", 16),
    ("Enugu", "South East", "No", 17),
    ("FCT", None, "No", 6),
    ("Gombe", "North East", "No", 11),
    ("Imo", "South East", "Marginal", 27),
    ("Jigawa", "North West", "No", 27),
    ("Kaduna", "North West", "No", 23),
    ("Kano", "North West", "No", 44),
    ("Katsina", "North West", "No", 34),
    ("Kebbi", "North West", "No", 21),
    ("Kogi", "North Central", "No", 21),
    ("Kwara", "North Central", "No", 16),
    ("Lagos", "South West", "No", 20),
    ("Nasarawa", "North Central", "No", 13),
    ("Niger", "North Central", "No", 25),
    ("Ogun", "South West", "No", 20),
    ("Ondo", "South West", "Yes", 18),
    ("Osun", "South West", "No", 30),
    ("Oyo", "South West", "No", 33),
    ("Plateau", "North Central", "No", 17),
    ("Rivers", "South South", "Yes", 23),
    ("Sokoto", "North West", "No", 23),
    ("Taraba", "North East", "No", 16),
    ("Yobe", "North East", "No", 17),
    ("Zamfara", "North West", "No", 14),
)

# Presidential terms as month ranges. The handover month (May) belongs to the incoming president.
DEFAULT_TERMS = (
    ("Jonathan", None, date(2015, 5, 1)),
    ("Buhari", date(2015, 5, 1), date(2023, 5, 1)),
    ("Tinubu", date(2023, 5, 1), None),
)


def default_states(spark: SparkSession) -> DataFrame:
    """Return the default states, with a single national office and null population and area."""
    rows = [(*state, "National", None, None) for state in DEFAULT_STATES]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["beneficiaries"])


def default_terms(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(DEFAULT_TERMS), TABLE_SCHEMAS["administrations"])
