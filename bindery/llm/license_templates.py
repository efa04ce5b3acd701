"""Default notice templates for licence scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """The standard wording of a licence notice, with required key phrases in square brackets."""

    label: str
    wording: str


# Standard notices and opening sentences of widely used licences.
TEMPLATES = (
    Template(
        "agpl",
        "under the terms of the [GNU Affero General Public License] as published by",
    ),
    Template("all-rights-reserved", "Copyright. [All rights reserved]"),
    Template(
        "apache-2",
        "Licensed under the [Apache License, Version 2].0 (the License); you may not use",
    ),
    Template("apache-2", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template("bsd", "[SPDX-License-Identifier: BSD]"),
    Template("cc-by", "Licensed under [CC BY 4.0]"),
    Template(
        "cc-by", "under a [Creative Commons Attribution 4.0] International License"
    ),
    Template("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    Template(
        "cc-by-nc",
        "under a [Creative Commons Attribution-NonCommercial] 4.0 International License",
    ),
    Template("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    Template("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    Template(
        "cc-by-sa",
        "under a [Creative Commons Attribution-ShareAlike] 4.0 International License",
    ),
    Template("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    Template("gpl-2", "licensed under the [GNU General Public License], [version 2]"),
    Template("gpl-2", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-3", "licensed under the [GNU General Public License], [version 3]"),
    Template("gpl-3", "[SPDX-License-Identifier: GPL-3.0]"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software "
        "[for any purpose with or without fee] is hereby granted",
    ),
    Template(
        "lgpl",
        "under the terms of the [GNU Lesser General Public License] as published by",
    ),
    Template("mit", "Released [under the MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy of this software]",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
