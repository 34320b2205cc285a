import pytest

from cartlake.llm.binary_files import open_file, publishing


def test_failed_write_leaves_no_visible_file_and_retry_overwrites(tmp_path):
    uri = f"file:{tmp_path}/part 0%.bin"
    with pytest.raises(InterruptedError), publishing(uri) as output:
        output.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.glob("[!_]*"))
    for content in (b"first", b"again"):
        with publishing(uri) as output:
            output.write(content)
    with open_file(uri) as reader:
        assert reader.read() == b"again"
    assert [path.name for path in tmp_path.glob("[!_]*")] == ["part 0%.bin"]
