from swipesift.cli import main

main()
