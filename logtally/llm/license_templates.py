"""Text templates for detecting common licenses, keyed by SPDX identifier."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Names used for each license in license notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
    "Unlicense": ["the Unlicense"],
}
_NOTICE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
)

# Grant clauses for licenses whose text omits the license name, plus the GNU file header.
_BSD_CLAUSE = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)
_GNU_CLAUSE_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU {}General Public License as published by the Free Software Foundation, either"
    " version {} of the License, or (at your option) any later version."
)
_CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies."
    ),
    "BSD-2-Clause": _BSD_CLAUSE,
    "BSD-3-Clause": (
        f"{_BSD_CLAUSE} Neither the name of the copyright holder nor the names of its contributors may be"
        " used to endorse or promote products derived from this software without specific prior"
        " written permission."
    ),
    "GPL-2.0": _GNU_CLAUSE_TEMPLATE.format("", "2"),
    "GPL-3.0": _GNU_CLAUSE_TEMPLATE.format("", "3"),
    "LGPL-2.1": _GNU_CLAUSE_TEMPLATE.format("Lesser ", "2.1"),
    "LGPL-3.0": _GNU_CLAUSE_TEMPLATE.format("Lesser ", "3"),
    "AGPL-3.0": _GNU_CLAUSE_TEMPLATE.format("Affero ", "3"),
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}


def build_default_templates(spark: SparkSession) -> DataFrame:
    """Build the default ``license`` and ``text`` templates. Union in full license texts as needed."""
    rows = list(_CLAUSES.items())
    for license_id, names in _LICENSE_NAMES.items():
        rows.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        rows += [
            (license_id, notice.format(name))
            for name in names
            for notice in _NOTICE_TEMPLATES
        ]
    return spark.createDataFrame(pa.table(list(zip(*rows)), ["license", "text"]))
