from swipesift.llm.cli import main

main()
