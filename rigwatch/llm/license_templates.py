"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. A ``family`` groups similar wordings so only the best overlapping match is kept."""

    license: str
    family: str
    text: str


_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version"
)

# Titles and standard notices of public licenses, labelled with SPDX identifiers where available.
TEMPLATES = (
    LicenseTemplate("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "Apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("MIT", "MIT", "under the MIT License"),
    LicenseTemplate("MIT", "MIT", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "BSD",
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate("GPL-2.0", "GNU", "GNU General Public License, version 2"),
    LicenseTemplate("GPL-2.0", "GNU", _GNU_GRANT.format("General", "2")),
    LicenseTemplate("GPL-3.0", "GNU", "GNU General Public License, version 3"),
    LicenseTemplate("GPL-3.0", "GNU", _GNU_GRANT.format("General", "3")),
    LicenseTemplate("LGPL-2.1", "GNU", _GNU_GRANT.format("Lesser General", "2.1")),
    LicenseTemplate("LGPL-3.0", "GNU", _GNU_GRANT.format("Lesser General", "3")),
    LicenseTemplate("AGPL-3.0", "GNU", _GNU_GRANT.format("Affero General", "3")),
    LicenseTemplate(
        "MPL-2.0", "MPL", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    LicenseTemplate("CC-BY-4.0", "CC", "CC BY 4.0"),
    LicenseTemplate("CC-BY-4.0", "CC", "Creative Commons Attribution 4.0"),
    LicenseTemplate("CC-BY-SA-4.0", "CC", "CC BY-SA 4.0"),
    LicenseTemplate(
        "CC-BY-SA-4.0", "CC", "Creative Commons Attribution-ShareAlike 4.0"
    ),
    LicenseTemplate("CC-BY-ND-4.0", "CC", "CC BY-ND 4.0"),
    LicenseTemplate("CC-BY-NC-4.0", "CC", "CC BY-NC 4.0"),
    LicenseTemplate(
        "CC-BY-NC-4.0", "CC", "Creative Commons Attribution-NonCommercial 4.0"
    ),
    LicenseTemplate("CC-BY-NC-SA-4.0", "CC", "CC BY-NC-SA 4.0"),
    LicenseTemplate("CC-BY-NC-ND-4.0", "CC", "CC BY-NC-ND 4.0"),
    LicenseTemplate(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("All-Rights-Reserved", "Reserved", "All rights reserved"),
)
