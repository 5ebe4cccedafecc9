from fitloom.cli import main
from fitloom.llm import jobs

main(modules=[jobs])
