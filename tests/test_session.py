from contextlib import ExitStack

import pytest

from loadwright.session import scoped_settings

CONF_KEY = "spark.sql.maxMetadataStringLength"


@pytest.mark.parametrize("own", [None, "50"])
def test_original_setting_is_restored_when_scopes_exit_out_of_order(spark, own):
    session = spark.newSession()
    if own:
        session.conf.set(CONF_KEY, own)
    with ExitStack() as stack:
        with scoped_settings(session, {CONF_KEY: "200"}):
            stack.enter_context(scoped_settings(session, {CONF_KEY: "300"}))
        assert session.conf.get(CONF_KEY) == "300"
    assert session.conf.get(CONF_KEY, None) == own


def test_invalid_setting_rolls_back_earlier_settings(spark):
    session = spark.newSession()
    settings = {CONF_KEY: "200", "spark.sql.shuffle.partitions": "many"}
    with pytest.raises(Exception, match="many"), scoped_settings(session, settings):
        pass
    assert session.conf.get(CONF_KEY, None) is None
