"""Text templates used by the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence label and the reference text to match for it.

    A template without `key_phrases` is a base phrase, which matches only if all its words appear consecutively. A
    template with them is a notice, which allows fuzzy matches as long as every key phrase is present.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


BASE_PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Standard one-line notices for common licences, and the opening words of their published headers.
NOTICES = (
    Template("mit", "Released under the MIT License", ("mit license",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("redistribution and use", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    *(
        Template(
            f"gpl-{version}.0",
            wording.format(version),
            ("gnu general public license", f"version {version}"),
        )
        for version in (2, 3)
        for wording in (
            "Licensed under the GNU General Public License, version {}",
            "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
            "version {} of the License",
        )
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("lesser general public license",),
    ),
    Template(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("affero general public license",),
    ),
    Template(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("commons attribution 4.0",),
    ),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", ("cc by nc",)),
    Template(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("attribution noncommercial",),
    ),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", ("cc by nd",)),
    Template(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives",
        ("attribution noderivatives",),
    ),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Template(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("attribution sharealike",),
    ),
    Template("cc0", "CC0 1.0 Universal Public Domain Dedication", ("cc0",)),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES
