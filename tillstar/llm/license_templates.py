"""Default templates for license scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text, its label, and the minimum word-level similarity required for a match."""

    label: str
    text: str
    min_score: float = 0.8


def _exact_phrase_template(label: str, text: str) -> Template:
    return Template(label, text, min_score=1.0)


# The names of the three common license families.
FAMILY_NAMES = (
    _exact_phrase_template("mit", "mit license"),
    _exact_phrase_template("apache", "apache license"),
    _exact_phrase_template("gpl", "general public license"),
)

# Short license markers that require an exact match.
MARKS = (
    _exact_phrase_template("all-rights-reserved", "all rights reserved"),
    _exact_phrase_template("cc-by", "CC BY 4.0"),
    _exact_phrase_template("cc-by-nc", "CC BY-NC"),
    _exact_phrase_template("cc-by-nd", "CC BY-ND"),
    _exact_phrase_template("cc-by-sa", "CC BY-SA"),
    _exact_phrase_template("cc0", "CC0 1.0"),
    _exact_phrase_template("cc-by", "Creative Commons Attribution 4.0"),
    _exact_phrase_template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    _exact_phrase_template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    _exact_phrase_template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    _exact_phrase_template("agpl", "GNU Affero General Public License"),
    _exact_phrase_template("lgpl", "GNU Lesser General Public License"),
    _exact_phrase_template("mpl", "Mozilla Public License"),
    _exact_phrase_template("mit", "SPDX-License-Identifier: MIT"),
    _exact_phrase_template("apache", "SPDX-License-Identifier: Apache"),
    _exact_phrase_template("gpl", "SPDX-License-Identifier: GPL"),
    _exact_phrase_template("bsd", "SPDX-License-Identifier: BSD"),
)

# Grant clauses from standard public license notices, which are often lightly edited.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (*FAMILY_NAMES, *MARKS, *NOTICES)
