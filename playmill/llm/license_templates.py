"""Built-in license templates: common names for each license, and its standard header or grant text."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, lit

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX identifiers mapped to the names used in license notices.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Artistic-1.0": ["Artistic License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "GFDL-1.2": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, version 1.3"],
    "GPL-1.0": ["GNU General Public License, version 1"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.0": ["GNU Library General Public License, version 2"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
}
_NOTICE_TEMPLATES = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
)
# Dates that follow the license name in the title of each full license text.
_TITLE_DATES = {
    "GFDL-1.2": "November 2002",
    "GFDL-1.3": "3 November 2008",
    "GPL-1.0": "February 1989",
    "GPL-2.0": "June 1991",
    "GPL-3.0": "29 June 2007",
    "LGPL-2.0": "June 1991",
    "LGPL-2.1": "February 1999",
    "LGPL-3.0": "29 June 2007",
    "AGPL-3.0": "19 November 2007",
}

# Published header and grant texts for these licenses.
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

STANDARD_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-1.0": _GNU_HEADER.format("General", "1"),
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.0": _GNU_HEADER.format("Library General", "2"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    RIGHTS_RESERVED: "All rights reserved.",
}

# The title of the full Apache license, and the header used by Apache Software Foundation projects.
APACHE_VARIANTS = (
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE
file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to
You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at""",
)

TEMPLATES = [
    *STANDARD_TEXTS.items(),
    ("MIT", STANDARD_TEXTS["MIT"].partition("\n\n")[0]),
    *(("Apache-2.0", text) for text in APACHE_VARIANTS),
    *(
        (spdx_id, f"{_LICENSE_NAMES[spdx_id][0]}, {date}")
        for spdx_id, date in _TITLE_DATES.items()
    ),
    *(
        (spdx_id, notice.format(name))
        for spdx_id, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_TEMPLATES
    ),
]


def load_builtin_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame of ``license`` and ``text``. Append rows to detect more licenses."""
    pairs = from_json(lit(json.dumps(TEMPLATES)), "array<array<string>>")
    pairs_df = spark.range(1, numPartitions=1).select(explode(pairs).alias("pair"))
    return pairs_df.select(
        col("pair")[0].alias("license"), col("pair")[1].alias("text")
    )
