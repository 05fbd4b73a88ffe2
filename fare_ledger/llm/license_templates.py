"""Names and standard notices of common licenses, used as templates for license scanning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Known names for each license. Names require an exact word-for-word match.
LICENSE_NAMES = {
    "agpl": ["Affero General Public License"],
    "all-rights-reserved": ["All rights reserved"],
    "apache": ["Apache License", "SPDX-License-Identifier: Apache"],
    "bsd": ["BSD License"],
    "bsd-2-clause": ["BSD 2-Clause"],
    "bsd-3-clause": ["BSD 3-Clause"],
    "cc-by": ["CC BY 3.0", "CC BY 4.0", "Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nc-nd": [
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ],
    "cc-by-nc-sa": [
        "CC BY-NC-SA",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0"],
    "gpl": ["General Public License", "SPDX-License-Identifier: GPL"],
    "isc": ["ISC License"],
    "lgpl": ["Lesser General Public License", "SPDX-License-Identifier: LGPL"],
    "mit": ["MIT License", "SPDX-License-Identifier: MIT"],
    "mpl": ["Mozilla Public License"],
}

# Standard notice for each license. Fuzzy-matched, since authors fill in names and drop sentences.
LICENSE_NOTICES = {
    "apache": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.
    """,
    "bsd": """
        Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.
    """,
    "gpl": """
        This program is free software: you can redistribute it and/or modify it under the terms of
        the GNU General Public License as published by the Free Software Foundation, either version
        3 of the License, or (at your option) any later version. This program is distributed in the
        hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for
        more details.
    """,
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "lgpl": """
        This library is free software; you can redistribute it and/or modify it under the terms of
        the GNU Lesser General Public License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version. This library is
        distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser
        General Public License for more details.
    """,
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.
    """,
    "mpl": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.
    """,
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
        means.
    """,
}


def build_default_templates(
    spark: SparkSession, notice_min_percent: int = 80
) -> DataFrame:
    """Build a template for each license name (named verbatim) and notice (``<label> notice``)."""
    rows = [
        (name, label, name, 100)
        for label, names in LICENSE_NAMES.items()
        for name in names
    ]
    rows += [
        (f"{label} notice", label, text, notice_min_percent)
        for label, text in LICENSE_NOTICES.items()
    ]
    templates = array(*(struct(*map(lit, row)) for row in rows))
    df = spark.range(0, 1, 1, 1).select(inline(templates))
    return df.toDF("template", "label", "text", "min_percent")
