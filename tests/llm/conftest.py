import pytest


@pytest.fixture(scope="session")
def small_folder(exports):
    return str(exports / "sf0.001")


@pytest.fixture
def small_blocks(monkeypatch):
    """Reduce the block size so that a small corpus spans dozens of blocks and hash ranges."""
    monkeypatch.setattr("loadwright.llm.blocks.BLOCK_BYTES", 20_000)
