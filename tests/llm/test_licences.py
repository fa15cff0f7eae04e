import re

from hourloom.llm import licences


def scan(spark, rows):
    files = spark.createDataFrame([(i, *r, "x", "y") for i, r in enumerate(rows)], "doc_id long, path string, text string, term string, licence string")
    return {r.file_id: (r.licence, r.inherited_from) for r in licences.scan(files).collect()}


def test_headers_and_inheritance(spark):
    code = "x = 1\n" * 50
    rows = [
        ("lib/LICENSE", "MIT License\n\nPermission is hereby granted, free of charge, to any person\nobtaining a copy of this software\n\n" + code),
        ("lib/a.py", code),
        ("lib/deep/er/b.py", code),
        ("lib/deep/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("lib/deep/er/c.py", "# Licensed under the Apache License, Version 2.0 (the License)\n" + code),
        ("library/d.py", code),
        ("lib/e.py", "a driving licence is needed to drive a car in most countries of the world"),
        (None, None),
        ("lib/a.py", code),
    ]
    assert scan(spark, rows) == {
        0: ("MIT", None),
        1: ("MIT", "lib"),
        2: ("GPL-3.0", "lib/deep"),
        3: ("GPL-3.0", None),
        4: ("Apache-2.0", None),
        5: (None, None),
        6: ("MIT", "lib"),
        7: (None, None),
        8: ("MIT", "lib"),
    }
    assert scan(spark, []) == {}


def test_every_notice_matches_itself(spark):
    got = scan(spark, [(f"f{i}", text) for i, (_, text) in enumerate(licences.NOTICES)])
    assert [got[i][0] for i in range(len(got))] == [name for name, _ in licences.NOTICES]


def test_full_texts_and_standard_headers(spark):
    texts = dict(licences.full_texts())
    code = "\nint main(void) { return 0; }\n" * 20
    gpl = texts["GPL-3.0"]
    header = gpl[gpl.index("    This program is free software") : gpl.index("Also add information on how")]
    commented = re.sub("(?m)^ *", " * ", header.strip())
    bsd = re.sub("(?m)^", "# ", texts["BSD-2-Clause"])
    expected = {
        **{f"{name}/COPYING": (name, text) for name, text in texts.items()},
        "a.c": ("GPL-3.0", f"/*\n * A program.\n * Copyright (C) 2020 Some Author\n *\n{commented}\n */{code}"),
        "b.c": ("GPL-2.0", f"/*\n{commented.replace('version 3', 'version 2')}\n */{code}"),
        "c.py": ("BSD-2-Clause", f"# Copyright (c) 2020, Some Author. All rights reserved.\n#\n{bsd}\n{code}"),
        "d.c": ("GPL-2.0", f"// SPDX-License-Identifier: GPL-2.0-or-later{code}"),
        "e.rs": ("MIT OR Apache-2.0", f"/* SPDX-License-Identifier: MIT OR Apache-2.0 */{code}"),
        "f.txt": ("Proprietary", "Copyright 2020 Some Author. All rights reserved.\nAll rights reserved."),
        "BSD/LICENSE": ("BSD-3-Clause", texts["BSD-3-Clause"].replace("copyright holder", "University").replace("COPYRIGHT HOLDERS", "REGENTS")),
    }
    got = scan(spark, [(path, text) for path, (_, text) in expected.items()])
    assert {path: got[i][0] for i, path in enumerate(expected)} == {path: name for path, (name, _) in expected.items()}
