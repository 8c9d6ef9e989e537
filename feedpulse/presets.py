"""Built-in keyword rule presets.

A preset is an ordered list of ``(keyword, label, location)``; the first rule whose keyword
occurs in a post decides its label. Rule tables (``tag_rules``) can replace a preset.
"""

from __future__ import annotations

# The 30 basketball teams in rule order: keyword, team label, team location.
TEAMS = [
    ("hawks", "Hawks", "Atlanta"),
    ("celtics", "Celtics", "Boston"),
    ("nets", "Nets", "Brooklyn"),
    ("hornets", "Hornets", "Charlotte"),
    ("bulls", "Bulls", "Chicago"),
    ("cavaliers", "Cavaliers", "Cleveland"),
    ("mavericks", "Mavericks", "Dallas"),
    ("nuggets", "Nuggets", "Denver"),
    ("pistons", "Pistons", "Detroit"),
    ("warriors", "Warriors", "Golden State"),
    ("rockets", "Rockets", "Houston"),
    ("pacers", "Pacers", "Indiana"),
    ("clippers", "Clippers", "Los Angeles"),
    ("lakers", "Lakers", "Los Angeles"),
    ("grizzlies", "Grizzlies", "Memphis"),
    ("heat", "Heat", "Miami"),
    ("bucks", "Bucks", "Milwaukee"),
    ("timberwolves", "Timberwolves", "Minnesota"),
    ("pelicans", "Pelicans", "New Orleans"),
    ("knicks", "Knicks", "New York"),
    ("thunder", "Thunder", "Oklahoma City"),
    ("magic", "Magic", "Orlando"),
    ("sixers", "Sixers", "Philadelphia"),
    ("suns", "Suns", "Phoenix"),
    ("blazers", "Blazers", "Portland"),
    ("kings", "Kings", "Sacramento"),
    ("spurs", "Spurs", "San Antonio"),
    ("raptors", "Raptors", "Toronto"),
    ("jazz", "Jazz", "Utah"),
    ("wizards", "Wizards", "Washington"),
]

# Label given to a post that no rule matches.
UNKNOWN = "Unknown"

# Name of the standard rule set in a rule table.
TEAMS_RULE_SET = "teams"
