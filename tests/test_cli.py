import pytest

from citerate.cli import main
from citerate.sources.stored import StoredTable

SETTINGS_TEMPLATE = """
index_location = "{folder}/index"
top_k = 1
folder = {{ root = "{folder}" }}
file_filter = {{ directory = "notes", suffix = ".txt" }}
encoder = {{ kind = "hashing", width = 64 }}
model = {{ kind = "digest" }}
"""


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_index_search_ask_and_chat_share_one_settings_file(
    spark, run, tmp_path, data_root
):
    settings = tmp_path / "settings.toml"
    settings.write_text(SETTINGS_TEMPLATE.format(folder=tmp_path))
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes/cover.txt").write_text("hail damage\fglass breakage")
    (tmp_path / "notes/empty.txt").touch()
    assert run("index", settings) == "2 chunks stored, 1 files unreadable\n"
    search_output = run("search", settings, "--question", "Breakage, glass?")
    assert search_output == f"1. (Score: 0.0000)\nglass breakage\n{'-' * 50}\n"
    assert run("ask", settings, "--question", "hail").endswith("\n- notes/cover.txt\n")
    run("ask", settings, "--question", "hail", "--output", tmp_path / "asked")
    assert run("renew", settings, tmp_path / "asked") == "0 answers renewed\n"
    assert run("cells", settings).startswith("2 cells trained")
    assert (
        run("search", settings, "--approximate", "--question", "Breakage, glass?")
        == search_output
    )
    run(
        "chat", settings, data_root / "sf0.001/chat_turns.parquet", tmp_path / "answers"
    )
    assert not StoredTable(spark, f"{tmp_path}/answers").read().isEmpty()


def test_loaded_contracts_can_be_recalibrated(run, tmp_path):
    # Synthetic data: one valid contract followed by a malformed line.
    (tmp_path / "export.csv").write_text(
        "1,7,83,3,1,Agent,4,Tiers,8,Trajet,0,0,2,1.5,100,150,\nx"
    )
    load_output = run("load", tmp_path / "export.csv", tmp_path / "contracts")
    assert load_output == "1 contracts loaded, 1 lines set aside\n"
    assert "30.0" in run(
        "recalibrate", tmp_path / "contracts", tmp_path / "out", "--target", 1.2
    )


def test_invalid_settings_exit_with_error_message(run, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text('encoder = { kind = "magic" }')
    with pytest.raises(SystemExit):
        run("index", tmp_path / "settings.toml")
    assert "[encoder] needs a kind, one of hashing" in capsys.readouterr().err
