"""Load specifications, job lists and the code that executes them."""
