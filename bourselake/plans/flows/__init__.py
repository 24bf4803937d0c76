"""Daily investor flows: what foreign (`fipi`) and local (`lipi`) client types bought and sold, by sector."""
