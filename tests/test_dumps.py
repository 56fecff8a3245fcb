"""zstd dump files: writing, and reading back with large windows and odd endings."""

import os
import subprocess
import sys

import zstandard

from postlens.sources import dumps


def test_round_trip_with_2gib_window(spark, scratch):
    # Made-up lines: blanks, CR, an empty line and multi-byte characters.
    lines = ['{"a": 1}', "", "  padded \r", "é" * 5000 + "😀", "last"]
    rows = [("x/A.zst", i, l) for i, l in enumerate(lines)] + [("x/B.zst", 0, "only")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    manifest = {r.file_name: r for r in dumps.write_dump_files(df, scratch, window_log=31,
                                                               chunk_lines=2,
                                                               unterminated=("x/B.zst",)).collect()}
    assert {n: r.lines for n, r in manifest.items()} == {"x/A.zst": 5, "x/B.zst": 1}
    with open(manifest["x/A.zst"].path, "rb") as fh:
        data = fh.read()
    assert zstandard.get_frame_parameters(data).window_size == 1 << 31
    text = zstandard.ZstdDecompressor(max_window_size=1 << 31).stream_reader(
        data, read_across_frames=True).read().decode("utf-8")
    assert text == "".join(l + "\n" for l in lines)
    back = dumps.read_dump_files(spark, {n: r.path for n, r in manifest.items()})
    got = sorted((r.file_name, r.line_no, r.line) for r in back.collect())
    assert got == sorted(rows)


def test_multibyte_across_read_blocks(spark, scratch, monkeypatch):
    path = f"{scratch}/m.zst"
    text = ("ab" + "€" * 7 + "\n") * 50
    with open(path, "wb") as fh:
        fh.write(zstandard.ZstdCompressor().compress(text.encode("utf-8")))
    monkeypatch.setattr(dumps, "_READ_CHUNK", 7)
    # The read function runs in this process's tasks, so the small block size applies there
    # only when the module is shipped; check the generator directly instead.
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"file_name": ["m"], "path": [path]})
    out = [l for b in dumps._read_files([batch]) for l in b.column("line").to_pylist()]
    assert out == ["ab" + "€" * 7] * 50


def test_empty_file(spark, scratch):
    path = f"{scratch}/e.zst"
    with open(path, "wb") as fh:
        fh.write(zstandard.ZstdCompressor().compress(b""))
    assert dumps.read_dump_files(spark, {"e": path}).count() == 0


def test_memory_does_not_grow_with_files(spark, scratch):
    # Made-up lines that hardly compress, in a process of its own, so that its memory can be told.
    code = """if True:
        import os, resource, sys
        import pyarrow as pa
        from postlens.sources import dumps
        lines = [os.urandom(500).hex() for _ in range(20000)]
        chunk = pa.table({"file_name": ["a"] * 20000, "line_no": range(20000), "line": lines, "_chunk": [0] * 20000})
        peak = lambda: resource.getrusage(resource.RUSAGE_SELF).ru_maxrss // 1024
        before = peak()
        part = dumps._compress_chunks(sys.argv[1], 31, 3)(chunk)["part"][0].as_py()
        with open(part, "rb") as fh, open(part + ".all", "wb") as out:
            out.write(fh.read() * 12)
        batch = pa.RecordBatch.from_pydict({"file_name": ["a"], "path": [part + ".all"]})
        assert sum(len(b) for b in dumps._read_files([batch])) == 240000
        print(peak() - before)
    """
    done = subprocess.run([sys.executable, "-c", code, scratch], capture_output=True, text=True, check=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert int(done.stdout) < 190
