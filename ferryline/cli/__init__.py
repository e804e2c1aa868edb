"""Command-line interface. Each public function in a command module is a command of that name."""
