import pytest

from dimforge.sources.jdbc import JdbcTarget, _identifier, _quoted


def test_from_ini_and_password_hidden(tmp_path):
    # Made-up connection settings for the test; no database is contacted.
    ini = tmp_path / "database.ini"
    ini.write_text("[postgresql]\nhost = db.invalid\nport = 5432\nuser = etl\n"
                   "password = not-a-%real-secret\ndatabase = rental\n")
    t = JdbcTarget.from_ini(str(ini), "postgresql")
    assert t.url == "jdbc:postgresql://db.invalid:5432/rental"
    assert t.options()["password"] == "not-a-%real-secret"
    assert "not-a-%real-secret" not in repr(t)
    with pytest.raises(KeyError):
        JdbcTarget.from_ini(str(ini), "other")


def test_from_credentials():
    t = JdbcTarget.from_credentials("h.invalid", 1, "u", "p", "d", sslmode="require")
    assert t.options() == {"url": "jdbc:postgresql://h.invalid:1/d", "sslmode": "require",
                           "user": "u", "password": "p", "driver": "org.postgresql.Driver"}


def test_identifiers_are_plain():
    assert _identifier("public.rentals") == "public.rentals"
    for bad in ("rentals; drop table x", "a b", "x.y.z", ""):
        with pytest.raises(ValueError):
            _identifier(bad)


def test_table_names_keep_their_case():
    assert _quoted("warehouse.factRental") == '"warehouse"."factRental"'
