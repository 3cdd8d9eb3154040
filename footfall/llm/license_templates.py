"""Names, standard notices and texts of common licences, keyed by SPDX ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Licence names used in one-line notices, followed by common templates for those notices.
LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}
NOTICE_TEMPLATES = (
    "This work is licensed under the {}.",
    "This file is released under the terms of the {}.",
    "This software is distributed under the {}.",
)

# The operative clauses of the longer notices and licence texts.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License. Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
License for the specific language governing permissions and limitations under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC,
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": f"{_BSD} {_BSD_THIRD_CLAUSE}",
    "MPL-2.0": _MPL,
    "GPL-2.0": _GNU.format("General", "2"),
    "GPL-3.0": _GNU.format("General", "3"),
    "LGPL-2.1": _GNU.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU.format("Lesser General", "3"),
    "AGPL-3.0": _GNU.format("Affero General", "3"),
    "Unlicense": _UNLICENSE,
    RIGHTS_RESERVED: "All rights reserved.",
}


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with `license` and `text` columns."""
    templates = list(LICENSE_TEXTS.items())
    for spdx_id, names in LICENSE_NAMES.items():
        templates.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates += [
            (spdx_id, notice.format(name))
            for name in names
            for notice in NOTICE_TEMPLATES
        ]
    licenses, texts = (F.lit(list(column)) for column in zip(*templates))
    rows = F.inline(F.arrays_zip(licenses, texts)).alias("license", "text")
    return spark.range(0, 1, 1, 1).select(rows)
