from shutterlake.cli import main
from shutterlake.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
