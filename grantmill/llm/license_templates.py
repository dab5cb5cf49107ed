"""Text templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A labeled license text. A span matches if it scores at least `min_score`; 1 requires a word-for-word match."""

    label: str
    text: str
    min_score: float = 1.0


KEY_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Public license names and their official notices or opening sentences.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0",
        0.8,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.",
        0.7,
    ),
    Template("cc-by", "Creative Commons Attribution 4.0 International"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        0.8,
    ),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template(
        "gpl-2.0",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "gpl-3.0",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        0.8,
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
        0.7,
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        0.7,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.8,
    ),
)
