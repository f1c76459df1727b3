"""Notice templates for the licence scanner. Square brackets mark required key phrases."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice and its ``label``. A notice that is a single key phrase must match word for word."""

    label: str
    text: str


# Exact phrases, matched wherever their words appear consecutively.
PHRASES = (
    Template("cc-by", "[cc by]"),
    Template("gpl", "[general public license]"),
    Template("reserved", "[all rights reserved]"),
)

_GNU_GRANT = (
    "free software: you can redistribute it and/or modify it under the terms of the [{}] as "
    "published by the Free Software Foundation, either [version {}] of the License"
)

# Standard wording of licence grants and references, labelled with lower-cased SPDX identifiers.
NOTICES = (
    Template("agpl-3.0", _GNU_GRANT.format("GNU Affero General Public License", "3")),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"),
    Template(
        "cc-by-4.0", "under a [Creative Commons Attribution 4.0] International License"
    ),
    Template("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    Template(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] License",
    ),
    Template("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    Template("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    Template(
        "cc-by-sa",
        "available under the [Creative Commons Attribution-ShareAlike] License",
    ),
    Template("cc0-1.0", "[CC0 1.0] Universal Public Domain Dedication"),
    Template("epl", "made available under the terms of the [Eclipse Public License]"),
    Template("gpl-2.0", _GNU_GRANT.format("GNU General Public License", "2")),
    Template("gpl-2.0", "licensed under the [GNU General Public License], [version 2]"),
    Template("gpl-3.0", _GNU_GRANT.format("GNU General Public License", "3")),
    Template("gpl-3.0", "licensed under the [GNU General Public License], [version 3]"),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("mit", "Released under the [MIT License]"),
    Template("mit", "Licensed under the [MIT License]"),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "[without restriction]",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "unlicense",
        "[free and unencumbered software] released into the [public domain]",
    ),
)
