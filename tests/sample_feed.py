"""Two synthetic feed snapshots with one edge case per line, plus a station-to-region map."""

import json
from pathlib import Path

SNAPSHOTS = {
    "20240703T100000Z.csv": [
        "RL,2101,ALBORA,03/07/2024 08:00:00,3,BRENNOVA,03/07/2024 08:45:00,5,,",
        'LD,580,TORVENTO,03/07/2024 01:30:00,-1,L`ORSA,03/07/2024 04:10:00,0,,"via ""B"", late"',
        "RL,2101,BRENNOVA,03/07/2024 09:00:00,9,ALBORA,03/07/2024 09:30:00,9,,",
        "RL,77A,BRENNOVA,03/07/2024 10:00:00,1,ALBORA,03/07/2024 10:30:00,1,,",
        "RL,3300,NULL,03/07/2024 11:00:00,3.7,ALBORA,03/07/2024 11:20:00,X,cancelled,",
        "RL,3301,CALO\\',03/07/2024 12:00:00,,ALBORA,03/07/2024 12:30:00,2,,",
        "RL,4400,BRENNOVA,31/02/2024 10:00:00,1,ALBORA,04/07/2024 10:30:00,1,,",
    ],
    "20240704T100000Z.csv": [
        "RL,2101,ALBORA,04/07/2024 08:00:00,0,BRENNOVA,04/07/2024 08:45:00,1,,",
        "RL,4401,BRENNOVA",
        "RL,4400,BRENNOVA,04/07/2024 10:00:00,1,ALBORA,04/07/2024 10:30:00,,,,extra",
        "ZZ,007,TORVENTO  ALTO,4/7/2024 9:05:00,2,ALBORA,4/7/2024 9:25:00,2.5,,",
    ],
}
REGIONS = {"ALBORA": "Zuvaria", "NULL": "Nerbasca", "TORVENTO ALTO": "Veskia"}


def write_landing_files(base_dir: Path, *snapshot_names: str) -> str:
    """Write snapshots (all by default) to the landing directory and the region map next to it."""
    (base_dir / "regions.json").write_text(json.dumps(REGIONS))
    landing_dir = base_dir / "landing"
    landing_dir.mkdir(exist_ok=True)
    for name in snapshot_names or SNAPSHOTS:
        temp_path = landing_dir / f"_{name}"
        temp_path.write_text("\n".join(SNAPSHOTS[name]) + "\n")
        temp_path.rename(landing_dir / name)
    return str(landing_dir)


def read_messages(messages_dir: Path) -> list[dict]:
    """Read all JSON messages from the part files under a directory."""
    files = messages_dir.glob("[!_.]*/part-*")
    return [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
