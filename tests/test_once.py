"""Costly steps run once per offer description."""

import pytest

from wattlens.operators.descriptions import offpeak_defaults, split_sections
from wattlens.sources.captures import scan_offer_details

DETAILS = "run_id long, profile_id long, offer_id string, fetched_ts timestamp, body string"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_detail_body_is_parsed_once_to_choose_it_and_once_to_read_it(spark):
    details = scan_offer_details(spark.createDataFrame([], DETAILS))
    assert _plan(details).count("parse_json") + _plan(details).count("parseJson") == 2


@pytest.mark.parametrize("job", [offpeak_defaults, split_sections])
def test_a_header_is_searched_once_per_description(spark, job):
    details = spark.createDataFrame([], "run_id long, profile_id long, offer_id string, text string")
    assert _plan(job(details)).count("potencia") == 1


def test_zones_reach_over_every_kind_of_line_end(spark):
    power, energy = "Precio potencia P1 40,10\n\r\u0085  P2 9,20 ", "Precio energía  0,1234 €/kWh\r\n fin"
    details = spark.createDataFrame([(1, 1, "a", power + energy)], "run_id long, profile_id long, offer_id string, text string")
    row = split_sections(details).first()
    assert (row.power_zone, row.energy_zone) == (power, energy)
